"""The load job: incoming arrivals into a keyed or append-only table.

Semantics (one client run after another, in ascending ``run_id``):

* rows with equal ``seq`` are one arrival (redelivered copies collapse);
* every arrival draws the next serial id in ``seq`` order, whatever happens to
  it later, continuing after ``start_after`` (the table's highest id);
* a run is rejected whole when any of its arrivals breaks a rule of the table;
* in accepted runs, a keyed table inserts the first arrival of each key that is
  not stored yet; an append-only table inserts every arrival;
* a column the run leaves null that the table fills with the load time takes
  the run's ``started_at``.

Because ids depend only on ``seq`` and "first arrival per key" only on arrival
order, the run-by-run result is computed for all runs at once: one range
exchange to number arrivals, one aggregate per run, one per key, and joins on
``run_id`` and the key.  Nothing is sequential per run.

A load records the ids it draws before it stores a row, so no later load draws them again
(:mod:`serialstore.sources.draws`).  A load name stands for one batch: a call with another
batch under that name is an error.  Each commit is one table segment whose name holds the
load's name, the commit number and the last run applied, so data and progress appear
together when the segment is finished.  A restarted load resumes after that run with the
same ids; a segment that a stop left unfinished is never read.

Whoever schedules the loads starts one at a time for each table.  Several writers' batches
are loaded together, as one batch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstore.operators.checks import apply_cuts, run_verdicts, with_violations
from serialstore.operators.keyed import insert_if_absent, unique_key_report
from serialstore.operators.serial import with_serial
from serialstore.session import WorkTables, enough_partitions
from serialstore.sources.draws import draw_for, known_draw, last_drawn, record_draw
from serialstore.sources.tables import (
    PROVENANCE_FIELDS,
    append_segment,
    create_table,
    finished_segments,
    new_segment_name,
    read_table,
)
from serialstore.spec import TableSpec

ORDER = "seq"
RUN = "run_id"
PROVENANCE = (RUN, ORDER)


class LoadNameUsed(RuntimeError):
    """A load name already stands for another batch."""


class LoadRejected(RuntimeError):
    """A plain append found rows that break the table's key."""


def one_per_arrival(batch: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per ``seq``."""
    return batch.dropDuplicates([ORDER])


def with_missing_columns(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Add every table column the batch omits as a typed null (the load may default it)."""
    for f in spec.schema.fields:
        if f.name != spec.serial and f.name not in batch.columns:
            batch = batch.withColumn(f.name, F.lit(None).cast(f.dataType))
    return batch


def checked_rows(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """The batch's rows with the trailing-space cut applied and a ``bad`` flag."""
    return with_violations(apply_cuts(with_missing_columns(batch, spec), spec), spec)


def checked_arrivals(batch: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """One row per arrival: ``seq``, ``run_id``, the ``keep`` columns and the ``bad`` flag.

    Rows are checked before copies collapse, so only these columns are shuffled.
    """
    return one_per_arrival(checked_rows(batch, spec).select(ORDER, RUN, *keep, "bad"))


@dataclass
class LoadPlan:
    """The lazily planned outcome of one load over all runs of a batch."""

    spec: TableSpec
    start_after: int
    arrivals: DataFrame  # one row per arrival: id, run_id, seq, cut values, bad
    runs: DataFrame  # one row per run with arrivals: run_id, rows, bad_rows, accepted, started_at
    inserted: DataFrame  # rows to append: id, run_id, seq and the table's other columns


def plan_load(
    spec: TableSpec,
    batch: DataFrame,
    load_runs: DataFrame,
    stored: DataFrame,
    start_after: int,
    work: WorkTables | None = None,
    columns: tuple[str, ...] | None = None,
) -> LoadPlan:
    """Plan a load of ``batch`` into a table whose current rows are ``stored``.

    ``work`` keeps the numbered arrivals and the run verdicts; the plan reads them until
    it is dropped.  ``columns`` limits the table columns carried to those the caller reads.
    """
    work = work or WorkTables(batch.sparkSession, spec.name)
    serial = spec.serial or "id"
    table_cols = [c for c in spec.columns if c != serial and (columns is None or c in columns)]
    checked = checked_rows(batch, spec).select(RUN, ORDER, *table_cols, "bad")
    with enough_partitions(batch):
        arrivals = with_serial(checked, ORDER, start_after, serial, dedupe=True, save=work.save)

        run_times = load_runs.select(RUN, "started_at")
        # Read back from a table, the verdicts are a plain join side, so Spark can split a run with very many rows.
        runs = work.save(run_verdicts(arrivals).join(run_times, on=RUN, how="left"))

    accepted_runs = runs.filter(F.col("accepted")).select(RUN, "started_at")
    accepted = arrivals.join(accepted_runs, on=RUN, how="inner")
    for name in set(spec.load_time) & set(table_cols):
        accepted = accepted.withColumn(name, F.coalesce(name, "started_at"))
    candidates = accepted.select(serial, RUN, ORDER, *table_cols)
    if spec.key:
        candidates = insert_if_absent(candidates, stored, spec.key, [RUN, ORDER])

    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in spec.schema.fields if f.name in table_cols]
    inserted = candidates.select(serial, RUN, ORDER, *typed)
    return LoadPlan(spec=spec, start_after=start_after, arrivals=arrivals, runs=runs, inserted=inserted)


@dataclass
class LoadResult:
    """What a load appended.

    ``rows`` reads the segments that the load wrote.  ``last_id`` is the last id it drew,
    also for rows it skipped.
    """

    rows: DataFrame
    last_id: int
    table_path: str
    segments: list[str]


def _written_rows(spark: SparkSession, spec: TableSpec, segments: list[str]) -> DataFrame:
    """Rows of the given segments: id, run_id, seq and the table's other columns."""
    schema = T.StructType(list(spec.schema.fields) + PROVENANCE_FIELDS)
    rows = spark.read.schema(schema).parquet(*segments) if segments else spark.createDataFrame([], schema)
    serial = spec.serial or "id"
    return rows.select(serial, RUN, ORDER, *[c for c in spec.columns if c != serial])


def _progress(spark: SparkSession, table_path: str, name: str) -> tuple[int, int | None]:
    """(next commit number, last run applied) from the named load's finished segments."""
    pattern = re.compile(re.escape(name) + r"\.commit(\d+)\.run(-?\d+)-[0-9a-f]+")
    found = [m for m in map(pattern.fullmatch, finished_segments(spark, table_path) or []) if m]
    if not found:
        return 0, None
    return max(int(m[1]) for m in found) + 1, max(int(m[2]) for m in found)


def _commit_bounds(runs: DataFrame, commits: int | None) -> list[int]:
    """Last run_id of each commit: ``commits`` run-id quantiles, always ending at the last run.

    Only the bounds (at most ``commits`` numbers) come back to the driver.
    """
    top = runs.agg(F.max(RUN)).collect()[0][0]
    if top is None:
        return []
    if not commits or commits <= 1:
        return [int(top)]
    marks = [i / commits for i in range(1, commits)]
    cuts = runs.agg(F.percentile_approx(RUN, marks, 10_000)).collect()[0][0] or []
    return sorted({int(c) for c in cuts if c is not None} | {int(top)})


def load(
    spark: SparkSession,
    spec: TableSpec,
    batch: DataFrame,
    load_runs: DataFrame,
    table_path: str,
    *,
    load_name: str | None = None,
    start_after: int | None = None,
    commits: int | None = None,
    through_run: int | None = None,
) -> LoadResult:
    """Load ``batch`` into the table at ``table_path`` and return the rows appended.

    Creates the table if absent (an existing one is kept as it is).  Every run is
    checked before any of its rows is written.  ``commits`` splits the write into
    that many commits of consecutive runs; ``through_run`` stops after that run
    (a later call with the same ``load_name`` resumes).  ``start_after`` defaults to
    the last id that any load of the table has drawn.
    """
    create_table(spark, spec, table_path)
    name = load_name or new_segment_name("load")
    work = WorkTables(spark, name)
    try:
        with enough_partitions(batch):
            return _load(spark, spec, batch, load_runs, table_path, work, name, start_after, commits, through_run)
    finally:
        work.drop()


def _load(
    spark: SparkSession,
    spec: TableSpec,
    batch: DataFrame,
    load_runs: DataFrame,
    table_path: str,
    work: WorkTables,
    name: str,
    start_after: int | None,
    commits: int | None,
    through_run: int | None,
) -> LoadResult:
    serial = spec.serial or "id"
    stored = table = read_table(spark, spec, table_path)
    known = known_draw(spark, table_path, name)
    if known:
        start_after = known.start_after
        # What an earlier start of this load stored must not count as conflicts.
        stored = table.filter(~F.col(serial).between(start_after + 1, known.last_id))
    elif start_after is None:
        start_after = last_drawn(spark, spec, table_path)
    commit_no, done_through = _progress(spark, table_path, name) if known else (0, None)

    plan = plan_load(spec, batch, load_runs, stored, start_after, work)
    values = [c for c in plan.arrivals.columns if c not in (serial, "bad")]
    draw = draw_for(plan.arrivals, values, name, start_after)
    if known is None:
        record_draw(spark, table_path, draw)
    elif draw != known:
        raise LoadNameUsed(f"load {name!r} was started with another batch; give this one a name of its own")
    pending = plan.inserted
    run_scope = plan.runs
    if done_through is not None:
        pending = pending.filter(F.col(RUN) > F.lit(done_through))
        run_scope = run_scope.filter(F.col(RUN) > F.lit(done_through))
        # Rows that reached the table in another way keep their ids and are not written again.
        landed = table.filter(F.col(serial) > F.lit(start_after)).select(serial)
        pending = pending.join(landed, on=serial, how="left_anti")
    if through_run is not None:
        pending = pending.filter(F.col(RUN) <= F.lit(through_run))
        run_scope = run_scope.filter(F.col(RUN) <= F.lit(through_run))
    bounds = _commit_bounds(run_scope, commits)
    if len(bounds) > 1:
        pending = work.save(pending)
    segments: list[str] = []
    low = done_through
    for bound in bounds:
        chunk = pending.filter(F.col(RUN) <= F.lit(bound))
        if low is not None:
            chunk = chunk.filter(F.col(RUN) > F.lit(low))
        segment = new_segment_name(f"{name}.commit{commit_no}.run{bound}")
        segments.append(append_segment(chunk, spec, table_path, segment=segment, extra=PROVENANCE))
        commit_no += 1
        low = bound
    return LoadResult(_written_rows(spark, spec, segments), draw.last_id, table_path, segments)


def plain_append(
    spark: SparkSession, spec: TableSpec, rows: DataFrame, table_path: str, order_by: str | None = None
) -> str:
    """Append ``rows`` as one insert without a conflict rule; returns the segment written.

    Rows that name no id draw the next ones, in the order of the unique column ``order_by``
    if given.  Omitted columns are null, but for load times, which take the current time.
    The append fails as a whole, and writes nothing, if a row breaks a rule of the table
    or would repeat an id or a key.
    """
    create_table(spark, spec, table_path)
    serial = spec.serial or "id"
    work = WorkTables(spark, f"append-{spec.name}")
    try:
        table = read_table(spark, spec, table_path)
        checked = checked_rows(rows, spec)
        for name in spec.load_time:
            checked = checked.withColumn(name, F.coalesce(F.col(name).cast("timestamp"), F.current_timestamp()))
        if serial in rows.columns:
            checked = work.save(checked.withColumn("bad", F.col("bad") | F.col(serial).isNull()))
        else:
            place = F.col(order_by) if order_by else F.monotonically_increasing_id()
            start_after = last_drawn(spark, spec, table_path)
            checked = with_serial(checked.withColumn("_place", place), "_place", start_after, serial, save=work.save)
            # An insert that fails has drawn its ids all the same.
            record_draw(spark, table_path, draw_for(checked, [serial], new_segment_name("append"), start_after))
        if not checked.filter("bad").isEmpty():
            raise LoadRejected(f"append breaks a rule of {spec.name}")
        for key in filter(None, (serial if serial in rows.columns else None, spec.key)):
            if not unique_key_report(checked, table, key).isEmpty():
                raise LoadRejected(f"append would repeat {key} values already stored or given twice")
        return append_segment(checked, spec, table_path)
    finally:
        work.drop()
