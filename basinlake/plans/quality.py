"""Data-quality checks on the raw report tables.

Rules become boolean columns evaluated in one scan and summed by partial
aggregates.  Duplicate detection groups on the full line; because one line
may be repeated across a large share of the table, its copies are expanded
again in chunks spread over many tasks, never in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinlake.functions.numbers import is_blank, parse_number
from basinlake.plans import oracle
from basinlake.plans.warehouse import VOLUMETRIC_COLUMNS

VOLUMETRIC_REASONS = ["volume_missing", "volume_unparseable", "volume_negative", "hours_unparseable",
                      "location_incomplete", "month_malformed", "operator_missing", "repeated_line"]

NGL_MEASURES = ["GasProduction", "OilProduction", "CondensateProduction", "WaterProduction", "ResidueGasVolume",
                "Energy", "EthaneMixVolume", "EthaneSpecVolume", "PropaneMixVolume", "PropaneSpecVolume",
                "ButaneMixVolume", "ButaneSpecVolume", "PentaneMixVolume", "PentaneSpecVolume", "LiteMixVolume",
                "Hours"]

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
MAX_MONTHLY_HOURS = 744


def _line_rules() -> dict:
    v = parse_number("Volume")
    h = parse_number("Hours")
    return {
        "volume_missing": is_blank("Volume"),
        "volume_unparseable": ~is_blank("Volume") & v.isNull(),
        "volume_negative": F.coalesce(v < 0, F.lit(False)),
        "hours_unparseable": F.col("Hours").isNotNull() & ~F.coalesce(h.between(0, MAX_MONTHLY_HOURS), F.lit(False)),
        "location_incomplete": F.col("FacilityTownship").isNull() | F.col("FacilityRange").isNull()
        | F.col("FacilityMeridian").isNull(),
        "month_malformed": ~F.coalesce(F.col("ProductionMonth").rlike(MONTH_PATTERN), F.lit(False)),
        "operator_missing": F.col("OperatorBAID").isNull(),
    }


def quarantine_volumetric_lines(volumetrics: DataFrame, copies_per_task: int = 100_000) -> DataFrame:
    """Every failing line with the list of rules it fails.

    Equal lines are collapsed to one row with a copy count (a partial
    aggregate, so even a line repeated across a large share of the table is
    reduced in every task), and the rules run once per distinct line.  Copies
    are indistinguishable, so one of them is the first and the rest are marked
    ``repeated_line``.  Lines with up to ``copies_per_task`` copies are expanded
    where they are; a line with more is cut into chunks of that many copies,
    the chunks are spread over tasks, and each task expands its own chunks.
    """
    spark = volumetrics.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = volumetrics.groupBy(*VOLUMETRIC_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    rules = _line_rules()
    base = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in rules.items()]), lambda x: x.isNotNull())
    counted = counted.select(*VOLUMETRIC_COLUMNS, "_copies", base.alias("_base"))
    few = counted.where(F.col("_copies") <= copies_per_task).select(
        *VOLUMETRIC_COLUMNS, "_base", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    chunks = counted.where(F.col("_copies") > copies_per_task).select(
        *VOLUMETRIC_COLUMNS, "_base", "_copies",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("_copies") / copies_per_task).cast("int") - 1)).alias("_chunk"))
    chunks = chunks.repartition(n, "_chunk", F.xxhash64(*VOLUMETRIC_COLUMNS))
    first = F.col("_chunk") * copies_per_task + 1
    many = chunks.select(
        *VOLUMETRIC_COLUMNS, "_base",
        F.explode(F.sequence(first, F.least(first + copies_per_task - 1, F.col("_copies")))).alias("_copy"))
    expanded = few.unionByName(many)
    reasons = F.when(F.col("_copy") > 1, F.array_append(F.col("_base"), F.lit("repeated_line"))).otherwise(
        F.col("_base"))
    return expanded.select(*VOLUMETRIC_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)


def validate_volumetric_rows(quarantine: DataFrame) -> DataFrame:
    """Failure count per rule from the quarantined lines, one row per rule even when nothing fails."""
    spark = quarantine.sparkSession
    counts = quarantine.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"))
    all_reasons = spark.createDataFrame([(r,) for r in VOLUMETRIC_REASONS], "reason string")
    # counts has at most one row per rule, so broadcasting it is bounded by construction.
    return all_reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))


def validate_ngl_rows(ngl_volumes: DataFrame) -> DataFrame:
    """Missing, unparseable and negative counts for each of the sixteen well measures."""
    aggs = []
    for m in NGL_MEASURES:
        v = parse_number(m)
        aggs += [
            F.sum(is_blank(m).cast("long")).alias(f"{m}__missing"),
            F.sum((~is_blank(m) & v.isNull()).cast("long")).alias(f"{m}__unparseable"),
            F.sum(F.coalesce(v < 0, F.lit(False)).cast("long")).alias(f"{m}__negative"),
        ]
    sums = ngl_volumes.agg(*aggs)
    stack = ", ".join(
        f"'{m}', coalesce(`{m}__missing`, 0L), coalesce(`{m}__unparseable`, 0L), coalesce(`{m}__negative`, 0L)"
        for m in NGL_MEASURES
    )
    return sums.selectExpr(f"stack({len(NGL_MEASURES)}, {stack}) as (measure, missing, unparseable, negative)")


def duplicate_report_lines(volumetrics: DataFrame) -> DataFrame:
    """Sets of equal lines (all 19 columns, NULL equal to NULL) with more than one member."""
    return volumetrics.groupBy(*VOLUMETRIC_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    )


def late_submissions_by_month(volumetrics: DataFrame, late_after_days: int = 90) -> DataFrame:
    """Per production month: all lines, lines filed more than ``late_after_days`` after the month began."""
    month_start = F.when(F.col("ProductionMonth").rlike(MONTH_PATTERN),
                         F.try_to_timestamp(F.concat(F.col("ProductionMonth"), F.lit("-01")), F.lit("yyyy-MM-dd")))
    submitted = F.when(F.col("SubmissionDate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                       F.try_to_timestamp(F.col("SubmissionDate"), F.lit("yyyy-MM-dd")))
    lag = F.datediff(F.to_date(submitted), F.to_date(month_start))
    return volumetrics.select(F.col("ProductionMonth").alias("production_month"), lag.alias("lag")).groupBy(
        "production_month"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag") > late_after_days).alias("late_lines"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


# Equivalent DuckDB statements over the input tables, used by the tests.
_ALL = ", ".join(VOLUMETRIC_COLUMNS)
_VN = oracle.num("Volume")
_HN = oracle.num("Hours")
_BLANK_V = "(Volume IS NULL OR regexp_matches(Volume, '^\\s*$'))"

VALIDATE_VOLUMETRIC_ROWS_SQL = f"""
WITH r AS (
  SELECT 'volume_missing' AS reason, count(*) FILTER (WHERE {_BLANK_V}) AS lines FROM volumetrics
  UNION ALL SELECT 'volume_unparseable', count(*) FILTER (WHERE NOT {_BLANK_V} AND {_VN} IS NULL) FROM volumetrics
  UNION ALL SELECT 'volume_negative', count(*) FILTER (WHERE {_VN} < 0) FROM volumetrics
  UNION ALL SELECT 'hours_unparseable',
    count(*) FILTER (WHERE Hours IS NOT NULL AND NOT coalesce({_HN} BETWEEN 0 AND 744, false)) FROM volumetrics
  UNION ALL SELECT 'location_incomplete', count(*) FILTER (WHERE FacilityTownship IS NULL OR FacilityRange IS NULL
    OR FacilityMeridian IS NULL) FROM volumetrics
  UNION ALL SELECT 'month_malformed',
    count(*) FILTER (WHERE NOT coalesce(regexp_matches(ProductionMonth, '^[0-9]{{4}}-(0[1-9]|1[0-2])$'), false))
    FROM volumetrics
  UNION ALL SELECT 'operator_missing', count(*) FILTER (WHERE OperatorBAID IS NULL) FROM volumetrics
  UNION ALL SELECT 'repeated_line', coalesce(sum(n - 1), 0)
    FROM (SELECT count(*) AS n FROM volumetrics GROUP BY ALL_COLUMNS))
SELECT reason, CAST(lines AS BIGINT) AS lines FROM r
""".replace("ALL_COLUMNS", _ALL)


def _ngl_measure_sql(m: str) -> str:
    blank = f"({m} IS NULL OR regexp_matches({m}, '^\\s*$'))"
    return (f"SELECT '{m}' AS measure, count(*) FILTER (WHERE {blank}) AS missing, "
            f"count(*) FILTER (WHERE NOT {blank} AND {oracle.num(m)} IS NULL) AS unparseable, "
            f"count(*) FILTER (WHERE {oracle.num(m)} < 0) AS negative FROM ngl_volumes")


VALIDATE_NGL_ROWS_SQL = "\nUNION ALL\n".join(_ngl_measure_sql(m) for m in NGL_MEASURES)

DUPLICATE_REPORT_LINES_SQL = f"SELECT {_ALL}, count(*) AS copies FROM volumetrics GROUP BY ALL HAVING count(*) > 1"

LATE_SUBMISSIONS_BY_MONTH_SQL = """
WITH l AS (
  SELECT ProductionMonth AS production_month,
    date_diff('day',
      CASE WHEN regexp_matches(ProductionMonth, '^[0-9]{4}-(0[1-9]|1[0-2])$')
           THEN try_strptime(ProductionMonth || '-01', '%Y-%m-%d') END,
      CASE WHEN regexp_matches(SubmissionDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN try_strptime(SubmissionDate, '%Y-%m-%d') END) AS lag
  FROM volumetrics)
SELECT production_month, count(*) AS lines, count(*) FILTER (WHERE lag > 90) AS late_lines,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY production_month
"""


def operator_name_variants(volumetrics: DataFrame) -> DataFrame:
    """Operator business ids reported under more than one name, with the names (sorted) and line count.

    ``collect_set`` de-duplicates names map-side, so even an operator on a large
    share of the lines only carries its few distinct names through the shuffle.
    """
    g = volumetrics.where(F.col("OperatorBAID").isNotNull()).groupBy(
        F.col("OperatorBAID").alias("operator_baid")).agg(
        F.count(F.lit(1)).alias("lines"), F.sort_array(F.collect_set("OperatorName")).alias("names"))
    return g.where(F.size("names") > 1).select("operator_baid", F.size("names").alias("name_count"), "names", "lines")


OPERATOR_NAME_VARIANTS_SQL = """
WITH g AS (SELECT OperatorBAID AS operator_baid, count(*) AS lines,
             list_sort(list(DISTINCT OperatorName) FILTER (WHERE OperatorName IS NOT NULL)) AS names
           FROM volumetrics WHERE OperatorBAID IS NOT NULL GROUP BY 1)
SELECT operator_baid, CAST(len(names) AS INTEGER) AS name_count, names, lines FROM g WHERE len(names) > 1
"""
