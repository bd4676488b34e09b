"""Sign-up jobs: load the users table, report on the load, list and count users.

The users table is keyed by ``email`` (exact text) and numbered by ``id``.  The
load keeps the first arrival per email across accepted runs and skips emails
already stored; see :mod:`serialstore.plans.load` for the full rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.functions.text import USERS_REPORT_LAYOUT, USERS_REPORT_RULE, fixed_width_line
from serialstore.operators.checks import apply_cuts, run_verdicts, violations
from serialstore.operators.keyed import key_conflicts, unique_key_report
from serialstore.operators.reads import ordered, row_count
from serialstore.operators.serial import with_serial
from serialstore.plans.common import (
    given_table,
    load_runs,
    signups,
    staged_table,
    write_ordered_text,
)
from serialstore.plans.load import (
    ORDER,
    RUN,
    LoadRejected,
    LoadResult,
    checked_arrivals,
    load,
    one_per_arrival,
    plain_append,
)
from serialstore.session import cut_lineage, workspace
from serialstore.sources.tables import max_value, read_table
from serialstore.spec import CONTACTS, USERS

INSERTED_COLUMNS = ["id", "run_id", "seq", "full_name", "email", "age", "created_at"]
LIST_COLUMNS = ["pos", "id", "full_name", "email", "age"]
TABLE_COLUMNS = USERS.columns


def load_signups(spark: SparkSession, batch: DataFrame, runs: DataFrame, users_path: str, **options) -> LoadResult:
    """Insert-if-absent load of sign-up arrivals into the users table at ``users_path``."""
    return load(spark, USERS, batch, runs, users_path, **options)


def loaded_users_table(spark: SparkSession, data_dir: str, job: str) -> str:
    """Location of a users table after the sign-up load."""
    path = staged_table(spark, USERS, data_dir, job)
    load_signups(spark, signups(spark, data_dir), load_runs(spark, data_dir), path, load_name="signups")
    return path


def loaded_users(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The users table after the sign-up load."""
    return read_table(spark, USERS, loaded_users_table(spark, data_dir, job))


def users_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the sign-up load appends to users, with the run and arrival they came from."""
    path = staged_table(spark, USERS, data_dir, "users_seed_load")
    result = load_signups(spark, signups(spark, data_dir), load_runs(spark, data_dir), path, load_name="signups")
    return result.rows.select(*INSERTED_COLUMNS)


def users_load_and_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sign-ups, write the users table, then list every user by id with ``pos``."""
    path = loaded_users_table(spark, data_dir, "users_load_and_list")
    return ordered(read_table(spark, USERS, path), "id").select(*LIST_COLUMNS)


def users_total_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users after the sign-up load."""
    path = loaded_users_table(spark, data_dir, "users_total_after_load")
    return row_count(read_table(spark, USERS, path), "total")


def serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id every sign-up arrival draws: highest stored id plus its rank by ``seq``."""
    start = max_value(given_table(spark, USERS, data_dir), "id")
    arrivals = signups(spark, data_dir).select(ORDER)
    return with_serial(arrivals, ORDER, start, "id", dedupe=True).select(ORDER, "id")


def signup_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (arrival, users rule it breaks); only rows that break one are shuffled."""
    return violations(signups(spark, data_dir), USERS, keep=(ORDER, RUN)).dropDuplicates([ORDER, "rule"])


def accepted_arrivals(batch: DataFrame, *keep: str) -> DataFrame:
    """One row per arrival of the runs that a sign-up load accepts: run_id, seq and ``keep``.

    The accepted runs are written before the join: only then can Spark split a very large run.
    """
    arrivals = checked_arrivals(batch, USERS, *keep)
    accepted_runs = cut_lineage(run_verdicts(checked_arrivals(batch, USERS)).filter("accepted").select(RUN))
    return arrivals.join(accepted_runs, on=RUN, how="left_semi").select(RUN, ORDER, *keep)


def email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid arrivals the load skips: email stored already, or inserted by an earlier arrival."""
    accepted = accepted_arrivals(signups(spark, data_dir), "email")
    stored = given_table(spark, USERS, data_dir)
    skipped = key_conflicts(accepted, stored, "email", [RUN, ORDER], ORDER)
    return skipped.select(ORDER, "email", "reason")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append all sign-ups to users without a conflict rule, and list the emails that forbid it.

    One row per email that is stored or carried twice or more.  Fails if the append went
    through although there are any.
    """
    path = staged_table(spark, USERS, data_dir, "check_unique")
    arrivals = one_per_arrival(signups(spark, data_dir)).drop(RUN)
    report = cut_lineage(unique_key_report(apply_cuts(arrivals, USERS), read_table(spark, USERS, path), "email"))
    try:
        plain_append(spark, USERS, arrivals, path, order_by=ORDER)
    except LoadRejected:
        return report
    if not report.isEmpty():
        raise RuntimeError("users took emails that are stored or come twice")
    return report


def approx_distinct_signup_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct emails among the sign-ups (a sketch of 2^15 registers, below 1% standard error)."""
    sketch = F.hll_sketch_agg("email", 15)
    return signups(spark, data_dir).agg(F.hll_sketch_estimate(sketch).cast("double").alias("emails"))


def users_reload_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same sign-up load twice; the second inserts nothing."""
    path = staged_table(spark, USERS, data_dir, "users_reload_noop")
    batch, runs = signups(spark, data_dir), load_runs(spark, data_dir)
    load_signups(spark, batch, runs, path, load_name="first")
    load_signups(spark, batch, runs, path, load_name="second")
    return read_table(spark, USERS, path)


def middle_run(batch: DataFrame) -> int:
    """An approximate median run_id of a batch: a place to stop a load part way."""
    return int(batch.agg(F.percentile_approx(RUN, 0.5)).collect()[0][0])


def users_load_restart(spark: SparkSession, data_dir: str, commits: int = 8) -> DataFrame:
    """Stop the sign-up load part way, restart it, and return the users table it leaves."""
    path = staged_table(spark, USERS, data_dir, "users_load_restart")
    batch, runs = signups(spark, data_dir), load_runs(spark, data_dir)
    stop = middle_run(batch)
    load_signups(spark, batch, runs, path, load_name="signups", commits=commits, through_run=stop)
    load_signups(spark, batch, runs, path, load_name="signups", commits=commits)
    return read_table(spark, USERS, path)


def load_together(spark: SparkSession, batches: list[DataFrame], runs: DataFrame, users_path: str, **options) -> LoadResult:
    """Load the batches of several writers that are ready at the same time, as one batch.

    Each keeps its runs and arrival numbers, so the first arrival of an email wins
    whichever writer has it, and no writer waits for another.
    """
    return load_signups(spark, reduce(DataFrame.unionByName, batches), runs, users_path, **options)


def users_concurrent_loads(spark: SparkSession, data_dir: str, writers: int = 4) -> DataFrame:
    """Users after the sign-ups of four writers, each with runs of its own, are loaded together."""
    path = staged_table(spark, USERS, data_dir, "users_concurrent_loads")
    batch = signups(spark, data_dir)
    batches = [batch.filter(F.pmod(F.xxhash64(RUN), F.lit(writers)) == writer) for writer in range(writers)]
    load_together(spark, batches, load_runs(spark, data_dir), path)
    return read_table(spark, USERS, path)


def contacts_append_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert every sign-up into contacts, which checks nothing but its id; returns the rows appended."""
    path = staged_table(spark, CONTACTS, data_dir, "contacts_append_signups")
    arrivals = one_per_arrival(signups(spark, data_dir).select(ORDER, F.col("full_name").alias("name"), "email"))
    segment = plain_append(spark, CONTACTS, arrivals, path, order_by=ORDER)
    return spark.read.schema(CONTACTS.schema).parquet(segment)


def rejected_signups_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the good sign-ups of rejected runs after all, and set the bad ones aside.

    One row per arrival of a rejected run: seq, run_id, its outcome (bad, known or
    inserted) and the id it got.  The good arrivals form one further run, so they apply
    in arrival order.  Bad arrivals are written to a quarantine table with the rules
    they break.
    """
    path = staged_table(spark, USERS, data_dir, "signups_recovery")
    batch, runs = signups(spark, data_dir), load_runs(spark, data_dir)
    load_signups(spark, batch, runs, path)

    rejected = cut_lineage(run_verdicts(checked_arrivals(batch, USERS)).filter(~F.col("accepted")).select(RUN))
    rows = checked_arrivals(batch, USERS, "full_name", "email", "age")
    lost = cut_lineage(rows.join(rejected, on=RUN, how="left_semi"))
    violations(lost.filter("bad"), USERS, keep=(ORDER, RUN, "full_name", "email", "age")).write.parquet(
        f"{workspace(spark, 'signups_recovery')}/quarantine"
    )

    next_run = max_value(runs, RUN) + 1
    further = runs.agg(F.lit(next_run).alias(RUN), F.max("started_at").alias("started_at"))
    good = lost.filter(~F.col("bad")).withColumn(RUN, F.lit(next_run))
    second = load_signups(spark, good, further, path)
    found = lost.join(second.rows.select(ORDER, "id"), on=ORDER, how="left")
    outcome = F.when(F.col("bad"), "bad").when(F.col("id").isNull(), "known").otherwise("inserted")
    return found.select(ORDER, RUN, outcome.alias("outcome"), "id")


def users_report_lines(users: DataFrame) -> DataFrame:
    """The users client's fixed-width report as (pos, line): rules, header, one line per user."""
    ranked = ordered(users, "id")
    body = ranked.select(
        (F.col("pos") + 3).alias("pos"),
        fixed_width_line([F.col("id"), F.col("full_name"), F.col("email"), F.col("age")]).alias("line"),
    )
    header = fixed_width_line([F.lit(h) for h, _, _ in USERS_REPORT_LAYOUT])
    total = users.agg(F.count(F.lit(1)).alias("n"))
    frame = total.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).cast("long").alias("pos"), F.lit(USERS_REPORT_RULE).alias("line")),
                F.struct(F.lit(2).cast("long").alias("pos"), header.alias("line")),
                F.struct(F.lit(3).cast("long").alias("pos"), F.lit(USERS_REPORT_RULE).alias("line")),
                F.struct((F.col("n") + 4).cast("long").alias("pos"), F.lit(USERS_REPORT_RULE).alias("line")),
            )
        ).alias("l")
    ).select("l.pos", "l.line")
    return body.unionByName(frame)


def users_fixed_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the sign-up load: the fixed-width users report, also written as ordered text files."""
    path = loaded_users_table(spark, data_dir, "users_fixed_width_report")
    lines = cut_lineage(users_report_lines(read_table(spark, USERS, path)))
    write_ordered_text(lines, "pos", "line", f"{workspace(spark, 'users_report')}/report")
    return lines
