"""Dealing documents into shards of equal row counts on a consistent-hash ring.

The ring is a circle of cells.  Every shard owns the cells before its virtual nodes, and a document belongs to
the cell of its hash.  Loads are bounded: a shard keeps its own documents up to its quota, and the others go on
clockwise to the next shards with room.  Quotas add up to all rows and differ by one at most, so all shards end
exactly full, and a new shard moves few documents between the old ones.  All this is settled on the cells'
counts, which are as many for any input; documents are then placed by one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinlake.llm.common import checkpointed, read_table

SHARDS = 40
#: Virtual nodes of each shard, and the least number of cells for each of them.
NODES = 512
SPARSE = 2
#: Equal rows are written out in runs of at most so many.
RUN = 100_000


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def cell_bits(shards: int) -> int:
    """The ring has 2 to this power cells."""
    return (SPARSE * NODES * shards - 1).bit_length()


def cell_of(hashed: Column, shards: int) -> Column:
    """The cell of a 64-bit hash: its first bits, so that a ring with more cells keeps the order of the old one."""
    return F.shiftrightunsigned(hashed, 64 - cell_bits(shards))


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """``(cell, home)``: the shard of the first virtual node at or after each cell, clockwise.

    One more shard only takes cells, as the nodes of the others stay where they are.
    """
    nodes = spark.range(0, shards * NODES, 1, 1).select(_div(F.col("id"), F.lit(NODES)).cast("int").alias("home"), (F.col("id") % NODES).alias("node"))
    placed = nodes.select("home", F.xxhash64("home", "node").alias("hash")).groupBy(cell_of(F.col("hash"), shards).alias("cell")).agg(
        F.min_by("home", "hash").alias("home"))
    following = F.last("home", True).over(Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.min_by("home", F.when(F.col("home").isNotNull(), F.col("cell"))).over(Window.partitionBy())
    return spark.range(0, 1 << cell_bits(shards), 1, 1).withColumnRenamed("id", "cell").join(placed, "cell", "left").select("cell", F.coalesce(following, start).alias("home"))


def deal_cells(loads: DataFrame, shards: int) -> DataFrame:
    """``(cell, first, length, shard, slot)``: runs of each cell's rows, the shard that takes them, and their first slot there.

    ``loads`` has ``(cell, load)``.  Windows over the whole ring see one row per cell, whatever the input.
    """
    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    every, circle, own = Window.partitionBy(), Window.orderBy("cell"), Window.partitionBy("home")
    cells = ring(loads.sparkSession, shards).join(loads, "cell", "left").select("cell", "home", F.coalesce("load", F.lit(0)).cast("long").alias("load"))
    cells = cells.withColumn("rows", F.sum("load").over(every))
    quota = _div((F.col("home") + 1) * F.col("rows"), F.lit(shards)) - _div(F.col("home") * F.col("rows"), F.lit(shards))
    cells = cells.withColumn("quota", quota).withColumn(
        "kept", F.greatest(F.lit(0), F.least("load", F.col("quota") - before("load", own.orderBy("cell")))))
    # The room that a shard has left is spread over its cells, where documents that go on clockwise find it.
    room, number, many = F.col("quota") - F.sum("kept").over(own), F.row_number().over(own.orderBy("cell")), F.count("cell").over(own)
    cells = cells.withColumns({"over": F.col("load") - F.col("kept"), "room": _div(number * room, many) - _div((number - 1) * room, many)})
    # From the cell after which most room waits for documents, there is never room that earlier documents cannot fill.
    balance = F.sum(F.col("over") - F.col("room")).over(circle)
    cells = cells.withColumn("balance", balance).withColumn("turn", F.min(F.struct("balance", "cell")).over(every)["cell"])
    walk = Window.orderBy(F.col("cell") <= F.col("turn"), "cell")
    cells = checkpointed(cells.withColumns({"over_from": before("over", walk), "room_from": before("room", walk), "leaving": F.sum("over").over(every)}))
    # Both the documents that go on and the room for them are numbered along that walk; equal numbers meet.
    leaver = F.struct("cell", "kept", "over_from", "leaving")
    leaving = cells.where("over > 0").select(F.col("over_from").alias("at"), leaver.alias("from"), F.lit(None).cast("int").alias("shard"))
    taking = cells.where("room > 0").select(F.col("room_from").alias("at"), F.when(F.lit(False), leaver).alias("from"), F.col("home").alias("shard"))
    steps = leaving.unionByName(taking).groupBy("at").agg(F.max("from").alias("from"), F.max("shard").alias("shard"))
    along = Window.orderBy("at")
    moved = steps.select("at", F.last("from", True).over(along).alias("from"), F.last("shard", True).over(along).alias("shard"), F.lead("at").over(along).alias("end"))
    moved = moved.withColumn("length", F.coalesce("end", "from.leaving") - F.col("at"))
    runs = moved.select(F.col("from.cell").alias("cell"), (F.col("from.kept") + F.col("at") - F.col("from.over_from")).alias("first"), "length", "shard").unionByName(
        cells.select("cell", F.lit(0).cast("long").alias("first"), F.col("kept").alias("length"), F.col("home").alias("shard")))
    return runs.where("length > 0").withColumn("slot", before("length", Window.partitionBy("shard").orderBy("cell", "first")))


def deal_rows(keys: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``keys`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) added.

    Row counts of shards differ by one at most.  Rows are told apart by all their columns; equal rows are counted
    once and written out again in runs, so not even a row repeated all over the table ends up in one task.
    Reruns agree.  An input column named like one of the added columns is replaced.
    """
    names = [c for c in keys.columns if c not in ("shard", "slot")]
    row = F.struct(*names)
    counted = keys.groupBy(row.alias("row")).agg(F.count(F.lit(1)).alias("copies")).withColumn("hash", F.xxhash64("row"))
    counted = counted.withColumn("cell", cell_of(F.col("hash"), shards))
    order = Window.partitionBy("cell").orderBy("hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    numbered = checkpointed(counted.withColumn("before", F.coalesce(F.sum("copies").over(order), F.lit(0))))
    runs = deal_cells(numbered.groupBy("cell").agg(F.sum("copies").alias("load")), shards)
    few = numbered.where(F.col("copies") <= RUN).select("row", "cell", F.explode(F.sequence(F.col("before"), F.col("before") + F.col("copies") - 1)).alias("number"))
    many = numbered.where(F.col("copies") > RUN).withColumn("from", F.explode(F.sequence(F.col("before"), F.col("before") + F.col("copies") - 1, F.lit(RUN).cast("long"))))
    many = many.repartition("hash", "from").select("row", "cell", F.explode(F.sequence(F.col("from"), F.least(F.col("from") + RUN, F.col("before") + F.col("copies")) - 1)).alias("number"))
    # The ring has a fixed number of cells and at most three runs per cell on average, so its runs are small for any input.
    placed = few.unionByName(many).join(F.broadcast(runs), "cell").where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("length")))
    return placed.select("row.*", "shard", (F.col("slot") + F.col("number") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    keys = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return deal_rows(keys).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
