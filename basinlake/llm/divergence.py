"""How far the sources of a language differ in the terms they use.

Every source gives each of its language's common terms a smoothed share, in exact integers.  Two sources differ
by the sum over all terms of (p - q)^2 / (p + q).  That sum depends only on how many terms have count a in one
source and count b in the other.  These joint tables come from a matrix with one row per term and one 0/1 column
per (source, count): its transpose times itself holds every table.  Tasks multiply blocks of terms, Spark adds
the blocks up, and each cell is priced once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinlake.llm.common import checkpointed, read_table, utf8
from basinlake.operators.broadcast import bounded_broadcast

#: A language keeps the terms that so many of its documents hold.
LEAST_DOCUMENTS = 10
#: So many terms are listed for each source.
LISTED_TERMS = 10
#: A task adds up its counts until it holds so many terms.
HELD_TERMS = 500_000
#: A block has at most so many terms, and columns unless one term alone has more.
ROWS, COLUMNS = 4096, 1024
#: Bytes of letters and of characters beyond ASCII stay, A-Z in lower case; all others part terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(documents: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences and documents of each term.

    The empty term stands for the documents themselves, so that sources without any term are there too.
    Null texts, languages and sources count as empty; repeated rows count again.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> pd.DataFrame:
            rows = [(lang, source, term.decode(), n, docs[term]) for (lang, source), (times, docs) in held.items() for term, n in times.items()]
            return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                times, docs = held[lang, source]
                terms = utf8(text).translate(LETTERS).split()
                times.update(terms)
                times[b""] += 1
                docs.update({b"", *terms})
            if sum(len(times) for times, _ in held.values()) > HELD_TERMS:
                yield counted()
                held.clear()
        yield counted()

    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return named.mapInPandas(count, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def joint_levels(term: np.ndarray, source: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(source, count, source, count, terms)`` of every cell of the joint tables that some of the given terms fall in.

    The arrays name the non-zero counts; sources are whole numbers, and each pair of them comes once, the smaller first.
    Terms are halved until their 0/1 columns fit a block, so memory stays bounded.
    """
    rows, row = np.unique(term, return_inverse=True)
    levels, level = np.unique(count, return_inverse=True)
    columns, column = np.unique(source * len(levels) + level, return_inverse=True)
    if len(rows) > ROWS or (len(columns) > COLUMNS and len(rows) > 1):
        first = row < len(rows) // 2
        for half in (first, ~first):
            yield from joint_levels(term[half], source[half], count[half])
        return
    ones = np.zeros((len(rows), len(columns)), np.float32)
    ones[row, column] = 1
    of, size = np.divmod(columns, len(levels))
    for i in range(0, len(columns), COLUMNS):
        for j in range(i, len(columns), COLUMNS):
            product = ones[:, i:i + COLUMNS].T @ ones[:, j:j + COLUMNS]  # whole numbers up to ROWS, exact
            a, b = np.nonzero(product)
            terms = product[a, b].astype(np.int64)
            a, b = a + i, b + j
            other = of[a] < of[b]
            a, b = a[other], b[other]
            yield of[a], levels[size[a]], of[b], levels[size[b]], terms[other]


def joint_tables(terms: DataFrame) -> DataFrame:
    """``(lang, a, a_n, b, b_n, terms)``: how many terms occur ``a_n`` times in source ``a`` and ``b_n`` times in ``b``.

    ``terms`` has one row ``(lang, term, total, sources, counts)`` per term.  Cells with a zero count are left out, and
    of the two orders of a pair only one is there.  Terms of like frequency share blocks, which then need few columns.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("sources")
            names, code = np.unique(np.array(lists.flatten().to_pylist(), object), return_inverse=True)
            row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            langs = np.array(batch.column("lang").to_pylist(), object)
            count = batch.column("counts").flatten().to_numpy()
            for lang in dict.fromkeys(langs):
                own = langs[row] == lang
                for a, a_n, b, b_n, n in joint_levels(row[own], code[own], count[own]):
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(a), "a": names[a].tolist(), "a_n": a_n, "b": names[b].tolist(), "b_n": b_n, "terms": n},
                                                     pa.schema([("lang", pa.string()), ("a", pa.string()), ("a_n", pa.int64()),
                                                                ("b", pa.string()), ("b_n", pa.int64()), ("terms", pa.int64())]))

    near = terms.repartitionByRange("lang", "total", F.xxhash64("term")).sortWithinPartitions("lang", "total")
    return (near.select("lang", "sources", "counts").mapInArrow(multiply, "lang string, a string, a_n long, b string, b_n long, terms long")
            .groupBy("lang", "a", "a_n", "b", "b_n").agg(F.sum("terms").alias("terms")))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(count: Column, size: Column, kept: Column) -> Column:
    """1 + floor(10^9 * (count + 2) / (size + 2 * kept)), exact for sizes up to 9 * 10^15: three digits at a time."""
    whole = F.greatest(size + 2 * kept, F.lit(1).cast("long"))  # without kept terms nothing is ever priced
    rest, digits = count.cast("long") + 2, F.lit(0).cast("long")
    for _ in range(3):
        digits, rest = digits * 1000 + _div(rest * 1000, whole), (rest * 1000) % whole
    return digits + 1


def price(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), p + q)


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by how far they differ, part ``term`` the ``listed`` terms
    that the source uses most above its language.  Ties go by item.  Null texts, languages and sources count as empty.
    A source alone in its language has no pairs; a language without common terms gives pairs of value 0.
    """
    common = checkpointed(term_counts(documents).groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by"))
        .where((F.col("term") == "") | (F.col("docs") >= least))
        .select("lang", "term", "total", F.col("by.source").alias("sources"), F.col("by.n").alias("counts")))
    terms = common.where("term != ''")
    counts = terms.select("lang", "term", "total", F.explode(F.arrays_zip("sources", "counts")).alias("c")).select(
        "lang", "term", "total", F.col("c.sources").alias("source"), F.col("c.counts").alias("n"))
    langs = terms.groupBy("lang").agg(F.count("term").alias("kept"), F.sum("total").alias("lang_size"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    nothing = F.lit(0).cast("long")
    groups = checkpointed(
        common.where("term = ''").select("lang", F.explode("sources").alias("source")).join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, nothing).alias(c) for c in ("size", "kept", "lang_size")])
        .withColumn("none", share(nothing, F.col("size"), F.col("kept"))))

    def side(name: str) -> DataFrame:
        return bounded_broadcast(groups.select("lang", *[F.col(c).alias(f"{name}_{c}" if c != "source" else name) for c in ("source", "size", "kept", "none")]))

    a, b = side("a"), side("b")
    no_a, no_b, differ = F.col("a_none"), F.col("b_none"), F.col("a") != F.col("b")
    in_a, in_b = (share(F.col(f"{s}_n"), F.col(f"{s}_size"), F.col(f"{s}_kept")) for s in "ab")
    # Terms that one or both sources lack are priced from the counts of each source alone.
    joint = joint_tables(terms).join(a, ["lang", "a"]).join(b, ["lang", "b"]).select(
        "lang", "a", "b", (F.col("terms") * (price(in_a, in_b) - price(in_a, no_b) - price(no_a, in_b) + price(no_a, no_b))).alias("value"))
    levels = counts.groupBy("lang", F.col("source").alias("a"), F.col("n").alias("a_n")).agg(F.count("term").alias("terms"))
    single = levels.join(a, ["lang", "a"]).join(b, "lang").where(differ).select(
        "lang", "a", "b", (F.col("terms") * (price(in_a, no_b) - price(no_a, no_b))).alias("value"))
    both = joint.unionByName(single).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = both.select("lang", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("s"), "value").select("lang", "s.*", "value")
    neither = groups.select("lang", F.col("source").alias("a"), F.col("none").alias("a_none")).join(b, "lang").where(differ).select(
        "lang", "a", "b", (F.col("b_kept") * price(no_a, no_b)).alias("value"))
    pairs = both.unionByName(neither).groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item")).agg(F.sum("value").alias("value"))

    known = bounded_broadcast(groups.select("lang", "source", "size", "kept", "lang_size"))
    p, q = share(F.col("n"), F.col("size"), F.col("kept")), share(F.col("total"), F.col("lang_size"), F.col("kept"))
    above = counts.join(known, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q").select(
        "lang", "source", "item", price(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns).unionByName(
        above.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= listed).select(columns))


def document_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language, and by which terms."""
    return source_divergence(read_table(spark, source_dir, "documents"))
