r"""Tables saved as CSV files and read back without any loss.

Plain CSV cannot tell null from empty text, and quoted line breaks keep a file from being split among tasks.  Here a
null is ``\N``, and a backslash, line feed or carriage return inside a text is ``\\``, ``\n`` or ``\r``, so every line
of the file is one row.  Timestamps carry microseconds and their offset, arrays are JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {"header": True, "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NESTED = (T.ArrayType, T.MapType, T.StructType)


def _to_text(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(value, TIMESTAMP)
    text = F.to_json(value) if isinstance(field.dataType, NESTED) else value.cast("string")
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _from_text(field: T.StructField) -> Column:
    # Escaped backslashes part the text; only between them does a backslash begin a line break.
    parts = F.transform(F.split(F.col(f"`{field.name}`"), r"\\\\", -1), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    text = F.array_join(parts, "\\")
    return F.from_json(text, field.dataType) if isinstance(field.dataType, NESTED) else text.cast(field.dataType)


def save_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header line in every file; a snapshot that is there is replaced."""
    df.select(*[_to_text(f).alias(f.name) for f in df.schema]).write.options(**OPTIONS, quoteAll=True).mode("overwrite").csv(path)


def load_snapshot(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The saved table with the columns and types of ``schema``, which must be in the order of the file."""
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in wanted])
    return spark.read.schema(texts).options(**OPTIONS, mode="FAILFAST").csv(path).select(*[_from_text(f).alias(f.name) for f in wanted])
