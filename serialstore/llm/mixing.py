"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, and again for every
repeat it is allowed.  A document's virtual finish time is the source's words up
to and including it, divided by the source's target.  Taking documents in order
of finish time serves all sources in proportion to their targets at every
moment, and the mix ends where its words reach the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serialstore.llm.ordering import part_offsets, range_sorted, running_totals
from serialstore.session import WorkTables

# A word is a run of characters other than the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, budget: Column, max_repeats: int) -> DataFrame:
    """Add ``target`` and ``source_start`` to one row per source (source, weight, source_size).

    Targets share ``budget`` by weight, but none exceeds ``max_repeats`` times its
    source.  What a capped source leaves is shared again by weight: with sources
    ordered by cap per weight, the capped ones come first, and the first source
    whose share stays below its cap fixes the share of all later ones.  It is the
    largest share that fits, because shares only fall after it.
    """
    cap = F.col("source_size") * F.lit(max_repeats)
    by_ratio = Window.orderBy("_ratio", F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    share = (F.col("_budget") - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    by_name = Window.orderBy(F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("_cap", cap)
        .withColumn("_ratio", F.col("_cap") / F.col("weight"))
        .withColumn("_budget", budget.cast("double"))
        .withColumn("_share", share)
        .withColumn("_level", F.max(F.when(F.col("_share") <= F.col("_ratio"), F.col("_share"))).over(every))
        .withColumn("target", F.least(F.col("_cap"), F.coalesce("_level", "_ratio") * F.col("weight")).cast("double"))
        .withColumn("source_start", F.coalesce(F.sum("source_size").over(by_name), F.lit(0)))
        .select("source", "weight", "source_size", "target", "source_start")
    )


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .., ``cycle``, repeating over the sources by code point, null last."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    return sources.withColumn("weight", (F.row_number().over(by_name) - 1) % cycle + 1)


def finish_time(copy: Column) -> Column:
    """Virtual finish time of a document's ``copy`` (0 for the first pass over its source)."""
    return F.try_divide(copy * F.col("source_size") + F.col("_upto"), F.col("target"))


def mix(queued: DataFrame, targets: DataFrame, budget: int, max_repeats: int, work: WorkTables) -> DataFrame:
    """``queued`` (source, size, ``_order``, ``_arrival``, ..) with source_size, target, copies and taken.

    Every document of the table gets a row: one that the mix leaves out has no
    copies.  Documents without words, and all of an empty table, take nothing.
    """
    by_source = [F.col("source").isNull(), F.col("source"), F.col("_order"), F.col("_arrival")]
    summed = running_totals(queued, by_source, "size", work, "_total_upto")
    # One row per source; Spark broadcasts it only while it is small.
    with_target = summed.join(targets, summed["source"].eqNullSafe(targets["source"])).select(
        summed["*"], "source_size", "target", (F.col("_total_upto") - F.col("source_start")).alias("_upto")
    )
    served = work.save(with_target)

    copies = served.filter(F.col("size") > 0).select(
        "size", "_order", "_arrival", F.explode(F.array(*[finish_time(F.lit(i)) for i in range(max_repeats)])).alias("_finish")
    )
    ordered = range_sorted(copies, [F.col("_finish"), F.col("_order"), F.col("_arrival")], work)
    offsets = part_offsets(ordered, F.col("size"))
    last_part = offsets.filter(F.col("_before") < budget).agg(F.max_by(F.struct("_part", "_before"), "_part")).head()[0]
    if last_part is None:
        end = 0.0
    else:
        running = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
        tail = ordered.filter(F.col("_part") == last_part["_part"]).withColumn("_sum", F.sum("size").over(running))
        end = tail.filter(F.col("_sum") - F.col("size") + last_part["_before"] < budget).agg(F.max("_finish")).head()[0]
    taken = sum(
        (F.when(finish_time(F.lit(i)) <= F.lit(end), 1).otherwise(0) for i in range(max_repeats)), F.lit(0)
    )
    return served.withColumn("copies", taken).withColumn("taken", F.col("copies") * F.col("size"))


def mix_documents(
    docs: DataFrame, work: WorkTables, max_repeats: int = 3, share: float = 1.0, seed: int = 0
) -> DataFrame:
    """Mix ``docs`` (doc_id, text, source, ..) to cyclic source weights.

    The total budget is ``share`` of all words.  Returns each row's columns but the
    text, with size, source_size, target, copies and taken; columns named so are replaced.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    named = docs.drop("source_size", "target", "copies", "taken").withColumns(
        {"size": words, "_order": F.xxhash64("doc_id", F.lit(seed)), "_arrival": F.monotonically_increasing_id()}
    )
    queued = work.save(named.drop("text"))
    budget = int((queued.agg(F.sum("size")).head()[0] or 0) * share)
    sizes = queued.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = work.save(source_targets(cyclic_weights(sizes), F.lit(budget), max_repeats))
    return mix(queued, targets, budget, max_repeats, work)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all documents takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_documents(docs, WorkTables(spark, "mixed-documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def take_mix(docs: DataFrame, work: WorkTables) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    # Rows are known by id and text, so repeated rows are taken alike.
    row = F.xxhash64("doc_id", "text").alias("_row")
    mixed = mix_documents(docs.select("doc_id", "text", "source", row), work)
    copies = work.save(mixed.filter("copies > 0").groupBy("_row").agg(F.max("copies").alias("_copies")))
    taken = docs.withColumn("_row", row).join(copies, "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
