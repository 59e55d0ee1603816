"""Mix sources to target weights by a low-discrepancy schedule of equal-token blocks.

The documents of a source, in shuffled order, form a stream of words that is cut into blocks
of equal size. Slot i of the mix maps the golden-ratio point frac(i * 0.618...) through the
cumulative target weights to a source, so every stretch of the schedule is close to the
targets. The r-th slot of a source takes the r-th block of its stream, and the stream repeats
when it is used up. The points alone would pass over sources shorter than a block, so each source
then loses or gains slots until its words are as near to its own target as whole blocks allow.
All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.texts import read_table
from clinicflow.session import shared

WORDS = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949

#: Weights given to the sources in order, over and over; how much of all words the mix has; how
#: often a source may be used.
WEIGHTS, SHARE, REPEATS = (3, 1, 2), 1.5, 2

#: Blocks of an average source, most words in a block, and rows that a running total reads at once.
BLOCKS, MAX_BLOCK, CHUNK = 500, 4096, 4096


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source: source, docs, source_size, target, block (words in a block), blocks, turns (slots due).

    Targets share SHARE of all words by weight but stop at REPEATS times the source's size; what
    is over goes to the others by weight. Sources fill up in the order of size by weight, so
    the level that the rest reach follows from one running total. The windows hold one row a source.
    The slots due are those whose words come nearest to the target; a stream's last block counts
    with the words it has.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1)
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    sources = (sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
               .withColumn("weight", weight).withColumn("room", REPEATS * F.col("source_size"))
               .withColumn("level", (SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("room").over(before), F.lit(0)))
                           / F.sum("weight").over(after)))
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.struct(F.col("room") / F.col("weight"), "level"))).over(every)["level"]
    block = F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCK), F.floor(F.avg("source_size").over(every) / BLOCKS)))
    uses = F.floor(F.col("target") / F.nullif("source_size", F.lit(0)))
    rest = F.col("target") - uses * F.col("source_size")
    below = F.floor(rest / F.col("block"))
    nearer = F.least((below + 1) * F.col("block"), F.col("source_size")) - rest < rest - below * F.col("block")
    return (sources.withColumn("target", F.least(F.col("room").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight")))
            .withColumn("block", block).withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")))
            .withColumn("turns", F.coalesce(uses * F.col("blocks") + below + nearer.cast("long"), F.lit(0)))
            .select("source", "docs", "source_size", "target", "block", "blocks", "turns"))


def running_before(df: DataFrame, group: list[str], chunk: str, order: list, value: F.Column, name: str) -> DataFrame:
    """`df` with `name`: the sum of `value` over the group's earlier rows, by `chunk` and then `order`.

    Only the chunk totals of a group meet in one task, never its rows.
    """
    keys = [*group, chunk]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    earlier = F.sum("_total").over(Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*(F.col(k).alias(f"_{k}") for k in keys), F.coalesce(earlier, F.lit(0)).alias("_first"))
    inside = F.sum(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (df.withColumn(name, F.coalesce(inside, F.lit(0))).join(totals, same)
            .withColumn(name, F.col(name) + F.col("_first")).drop("_first", *(f"_{k}" for k in keys)))


def schedule(sources: DataFrame) -> DataFrame:
    """The mix itself: slot, source, block_index; slots in order give the training order.

    Sources are found by cutting the range of cumulative weights into cells, so a slot meets
    only the sources of its own cell. Every source has exactly the slots due to it; those that no
    point gave it are spread over the mix and share the number of the slot they stand beside.
    """
    spark = sources.sparkSession
    slots, cells = sources.agg(F.coalesce(F.round(F.sum("target") / F.max("block")), F.lit(0)).cast("long"),
                               F.greatest(F.count("*") * 4, F.lit(64))).first()
    every = Window.partitionBy()
    upper = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last())) / F.sum("target").over(every)
    ranges = (sources.withColumn("upper", upper).withColumn("lower", F.col("upper") - F.col("target") / F.sum("target").over(every))
              .where("target > 0").withColumn("cell", F.explode(F.sequence(
                  F.floor(F.greatest("lower", F.lit(0.0)) * cells), F.floor(F.col("upper") * cells)))))
    point = (F.col("id") + 0.5) * GOLDEN
    points = spark.range(slots).withColumn("point", point - F.floor(point)).withColumn("cell", F.floor(F.col("point") * cells))
    # Neighbouring ranges share a bound up to rounding; the smallest upper bound above a point decides.
    found = (points.join(ranges, "cell").where("point < upper + 1e-12 and point >= lower - 1e-12")
             .groupBy("id").agg(F.min(F.struct("upper", "source", "blocks", "turns")).alias("s")).select("id", "s.source", "s.blocks", "s.turns")
             .withColumn("chunk", F.floor(F.col("id") / CHUNK)))
    ranked = shared(running_before(found, ["source"], "chunk", ["id"], F.lit(1), "rank"))
    given = ranked.groupBy(F.col("source").alias("_s")).agg(F.count("*").alias("given"))
    added = (sources.join(given, F.col("source").eqNullSafe(F.col("_s")), "left")
             .withColumn("given", F.coalesce("given", F.lit(0))).where("turns > given")
             .withColumn("rank", F.explode(F.sequence("given", F.col("turns") - 1)))
             .withColumn("id", F.floor((F.col("rank") + 0.5) / F.col("turns") * slots)))
    columns = [F.col("id").alias("slot"), "source", F.pmod("rank", "blocks").alias("block_index")]
    return ranked.where("rank < turns").select(*columns).unionByName(added.select(*columns))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size (words), source_size, target (of its source) and taken (words the mix takes).

    A null source is a source of its own. Documents without words are never taken. Repeated
    rows are documents of their own. Reruns agree, as the shuffled order is a hash order.
    """
    sized = shared(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    sources = shared(source_targets(sized))
    uses = schedule(sources).groupBy("source", "block_index").agg(F.count("*").alias("uses"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("shuffle")), F.lit(1 << 40))
    about = sources.select(F.col("source").alias("_s"), "docs", "source_size", "target", "block")
    rows = (sized.join(about, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn("place", place)
            .withColumn("chunk", F.floor(F.col("place") / F.lit(float(1 << 40)) * F.ceil(F.col("docs") / CHUNK))))
    order = ["place", "doc_id", "size"]
    rows = running_before(rows, ["source"], "chunk", order, F.col("size"), "start").withColumn(
        "row", F.row_number().over(Window.partitionBy("source", "chunk").orderBy(*order)))
    pieces = rows.withColumn("piece", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("start") / F.col("block")), F.floor((F.col("start") + F.col("size") - 1) / F.col("block"))))))
    uses = uses.select(F.col("source").alias("_s"), "block_index", "uses")
    overlap = (F.least(F.col("start") + F.col("size"), (F.col("piece") + 1) * F.col("block"))
               - F.greatest(F.col("start"), F.col("piece") * F.col("block")))
    return (pieces.join(uses, F.col("source").eqNullSafe(F.col("_s")) & (F.col("piece") == F.col("block_index")), "left")
            .groupBy("source", "chunk", "row").agg(
                *(F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")),
                F.sum(F.coalesce(overlap * F.col("uses"), F.lit(0))).cast("long").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of `folder`."""
    return mix_sources(read_table(spark, folder, "documents"))
