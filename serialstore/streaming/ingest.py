"""Continuous ingestion: batch files arriving in a folder, loaded with the batch load's rules.

The stream reads the folder with a declared schema and hands each micro-batch to the same
planning code as the batch load (:func:`serialstore.plans.load.plan_load`), so ids,
whole-run rejection, load-time defaults and first-arrival-per-key behave as in one big load.

A run may be spread over several files.  Files arrive in arrival order and later runs have
later arrivals, so a run is complete once a row of a later run is there.  Until then its
rows are held back; when the source has ended, ``source_ended`` releases the last run.  A
row that comes after its run was loaded is judged alone and takes the next id.

Each micro-batch ends with one table segment, written last.  Next to the table, in
``_streams/<name>/<segment>``, lie the rows held back after it and the id that each arrival
drew.  Only what belongs to finished segments is ever read.  So a stop at any point undoes
the unfinished micro-batch as a whole, and its replay finds the ids it had drawn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstore.plans.load import ORDER, PROVENANCE, RUN, plan_load
from serialstore.session import WorkTables
from serialstore.sources.draws import draw_for, known_draw, last_drawn, record_draw
from serialstore.sources.tables import append_segment, create_table, finished_segments, new_segment_name, read_table
from serialstore.spec import TableSpec

# Each micro-batch looks through all stored keys once, so a stream that catches up takes its files in so few.
CATCH_UP_BATCHES = 4
NUMBERED = T.StructType([T.StructField(ORDER, T.LongType()), T.StructField("id", T.LongType())])


@dataclass(frozen=True)
class Step:
    """A micro-batch that was loaded: its place in the stream, its batch of which query, and its segment."""

    number: int
    batch: str
    segment: str


def finished_steps(spark: SparkSession, table_path: str, name: str) -> list[Step]:
    """The stream's steps so far, in order."""
    pattern = re.compile(re.escape(name) + r"\.step(\d+)\.(.+)-[0-9a-f]+")
    found = [(pattern.fullmatch(s), s) for s in finished_segments(spark, table_path) or []]
    return sorted((Step(int(m[1]), m[2], s) for m, s in found if m), key=lambda step: step.number)


def _area(table_path: str, name: str, segment: str) -> str:
    return f"{table_path.rstrip('/')}/_streams/{name}/{segment}"


def numbered_arrivals(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    """(seq, id): the id that each arrival of the stream drew, whether its row was stored or not."""
    paths = [f"{_area(table_path, name, step.segment)}/numbered" for step in finished_steps(spark, table_path, name)]
    return spark.read.schema(NUMBERED).parquet(*paths) if paths else spark.createDataFrame([], NUMBERED)


def load_step(
    spec: TableSpec, batch: DataFrame, load_runs: DataFrame, table_path: str, name: str, batch_name: str, source_ended: bool = False
) -> None:
    """Load one micro-batch and what was held back before it, but for its latest run unless the source has ended."""
    spark = batch.sparkSession
    steps = finished_steps(spark, table_path, name)
    if any(step.batch == batch_name for step in steps):
        return  # Spark replays a micro-batch whose end it did not see.
    work = WorkTables(spark, f"stream-{name}")
    try:
        rows = batch.dropDuplicates([ORDER])
        if steps:
            held = spark.read.schema(batch.schema).parquet(f"{_area(table_path, name, steps[-1].segment)}/held")
            rows = rows.unionByName(held).dropDuplicates([ORDER])
        rows = work.save(rows)
        first, earliest, latest = rows.agg(F.min(ORDER), F.min(RUN), F.max(RUN)).head()
        # Joins may send the run log to every task, so each micro-batch takes only its own part of it.
        load_runs = load_runs.filter(F.col(RUN).between(earliest, latest))
        if steps and first is not None:
            # Copies of loaded arrivals are dropped; files in arrival order leave few rows to compare with.
            known = numbered_arrivals(spark, table_path, name).filter(F.col(ORDER) >= first)
            rows = rows.join(known, on=ORDER, how="left_anti")
        complete = F.lit(True) if source_ended or latest is None else F.col(RUN) < latest

        number = steps[-1].number + 1 if steps else 0
        draw_name = f"{name}.step{number}"
        recorded = known_draw(spark, table_path, draw_name)
        start = recorded.start_after if recorded else last_drawn(spark, spec, table_path)
        table = read_table(spark, spec, table_path)
        plan = plan_load(spec, rows.filter(complete), load_runs, table, start, work)
        serial = spec.serial or "id"
        draw = draw_for(plan.arrivals, [c for c in plan.arrivals.columns if c not in (serial, "bad")], draw_name, start)
        if draw != recorded:
            if recorded:  # The step that stopped had other rows, so these need ids of their own.
                start = last_drawn(spark, spec, table_path)
                plan = plan_load(spec, rows.filter(complete), load_runs, table, start, work)
                draw = replace(draw, start_after=start, last_id=start + draw.rows)
            record_draw(spark, table_path, draw)

        segment = new_segment_name(f"{draw_name}.{batch_name}")
        area = _area(table_path, name, segment)
        rows.filter(~complete).write.parquet(f"{area}/held")
        plan.arrivals.select(ORDER, F.col(serial).alias("id")).write.parquet(f"{area}/numbered")
        append_segment(plan.inserted, spec, table_path, segment, extra=PROVENANCE)
    finally:
        work.drop()


def micro_batch_loader(spec: TableSpec, load_runs: DataFrame, table_path: str, name: str):
    """The ``foreachBatch`` function that applies one micro-batch of arrivals to the table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps this id in the checkpoint, so it survives restarts.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "query"
        load_step(spec, batch, load_runs, table_path, name, f"{query}.batch{batch_id}")

    return apply


def release_last_run(
    spark: SparkSession, spec: TableSpec, batch_schema: T.StructType, load_runs: DataFrame, table_path: str, name: str
) -> None:
    """Load the run that the stream still holds back, since no more of its rows will come."""
    steps = finished_steps(spark, table_path, name)
    if steps:
        nothing = spark.createDataFrame([], batch_schema)
        load_step(spec, nothing, load_runs, table_path, name, f"end{steps[-1].number + 1}", source_ended=True)


def files_to_catch_up(spark: SparkSession, source_dir: str) -> int:
    """Files for each micro-batch such that all files of ``source_dir`` fit in CATCH_UP_BATCHES of them."""
    source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    store = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sum(store.getContentSummary(found.getPath()).getFileCount() for found in store.globStatus(source) or [])
    return max(1, -(-files // CATCH_UP_BATCHES))


def ingest_folder(
    spark: SparkSession,
    spec: TableSpec,
    source_dir: str,
    batch_schema: T.StructType,
    load_runs: DataFrame,
    table_path: str,
    checkpoint_location: str,
    name: str = "stream",
    files_per_trigger: int | None = None,
    until_caught_up: bool = True,
    source_ended: bool = False,
):
    """Stream the batch files of ``source_dir`` into the table at ``table_path``.

    With ``until_caught_up`` the query processes every file present and stops
    (``availableNow``); otherwise it keeps polling and the caller owns the returned
    ``StreamingQuery``.  ``source_ended`` says that no more files will come, so that the
    last run is loaded as well once the stream has caught up.  Without ``files_per_trigger``
    a stream that catches up takes more files at a time the more there are, and one that
    keeps polling takes them one by one.
    """
    create_table(spark, spec, table_path)
    if files_per_trigger is None:
        files_per_trigger = files_to_catch_up(spark, source_dir) if until_caught_up else 1
    stream = (
        spark.readStream.schema(batch_schema)
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .parquet(source_dir)
    )
    writer = (
        stream.writeStream.foreachBatch(micro_batch_loader(spec, load_runs, table_path, name))
        .option("checkpointLocation", checkpoint_location)
        .queryName(f"{spec.name}_{name}")
    )
    if not until_caught_up:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if source_ended:
        release_last_run(spark, spec, batch_schema, load_runs, table_path, name)
    return query
