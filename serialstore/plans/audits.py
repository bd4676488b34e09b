"""Audits: what every load run did, which runs are rejected, and stored-table constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.operators.audit import constraint_audit
from serialstore.operators.checks import run_verdicts
from serialstore.plans.common import given_table, load_runs, signups, visit_arrivals
from serialstore.plans.load import RUN, LoadPlan, checked_arrivals, one_per_arrival, plan_load
from serialstore.session import cut_lineage
from serialstore.sources.tables import max_value
from serialstore.spec import USERS, VISITS, TableSpec

AUDIT_COLUMNS = ["run_id", "target", "rows", "accepted", "inserted", "first_id", "last_id"]


def run_accounts(plan: LoadPlan) -> DataFrame:
    """Per run with arrivals: arrivals, acceptance, rows inserted and the ids drawn."""
    drawn = plan.arrivals.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    inserted = plan.inserted.groupBy(RUN).agg(F.count(F.lit(1)).alias("inserted"))
    verdicts = plan.runs.select(RUN, "accepted", "bad_rows")
    return drawn.join(verdicts, on=RUN).join(inserted, on=RUN, how="left")


def _plan_for(spark: SparkSession, data_dir: str, spec: TableSpec, batch: DataFrame) -> LoadPlan:
    stored = given_table(spark, spec, data_dir)
    keys = (spec.key,) if spec.key else ()
    start = max_value(stored, spec.serial or "id")
    return plan_load(spec, batch, load_runs(spark, data_dir), stored, start, columns=keys)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load run with its account; the account's columns are null for a run without arrivals."""
    visits_plan = _plan_for(spark, data_dir, VISITS, visit_arrivals(spark, data_dir))
    users_plan = _plan_for(spark, data_dir, USERS, signups(spark, data_dir))
    accounts = run_accounts(visits_plan).unionByName(run_accounts(users_plan))
    return load_runs(spark, data_dir).join(accounts, on=RUN, how="left")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per load run: arrivals, accepted, rows inserted, first and last id drawn."""
    return load_accounts(spark, data_dir).select(
        RUN,
        "target",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("accepted", F.lit(True)).alias("accepted"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.col("first_id").cast("long").alias("first_id"),
        F.col("last_id").cast("long").alias("last_id"),
    )


def rejected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs their load rejects whole, with arrivals and bad arrivals per run."""
    verdicts = run_verdicts(checked_arrivals(visit_arrivals(spark, data_dir), VISITS)).unionByName(
        run_verdicts(checked_arrivals(signups(spark, data_dir), USERS))
    )
    rejected = verdicts.filter(~F.col("accepted"))
    runs = load_runs(spark, data_dir).select(RUN, "target")
    return rejected.join(runs, on=RUN).select(
        RUN, "target", F.col("rows").cast("long"), F.col("bad_rows").cast("long")
    )


def users_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users rows breaking the table's constraints (empty for a clean table)."""
    return constraint_audit(given_table(spark, USERS, data_dir), USERS)


def visits_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored visit rows breaking the log's constraints (empty for a clean log)."""
    return constraint_audit(given_table(spark, VISITS, data_dir), VISITS)


def users_email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users whose email equals another stored email except for letter case.

    Such rows are legal (keys compare exactly) but usually the same person; one
    row per user involved: email_folded (lower-cased), id, email, and how many
    stored users share the folded email.  The folded groups are written before they
    are joined back, so that Spark can split a very large one.
    """
    users = given_table(spark, USERS, data_dir).select("id", "email", F.lower("email").alias("email_folded"))
    groups = (
        users.groupBy("email_folded")
        .agg(F.count(F.lit(1)).alias("users"), F.countDistinct("email").alias("spellings"))
        .filter(F.col("spellings") >= 2)
        .select("email_folded", "users")
    )
    return users.join(cut_lineage(groups), on="email_folded").select("email_folded", "id", "email", F.col("users").cast("long"))


def visits_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit arrivals whose own time lies before their run started, and by how much.

    One row per such arrival (distinct seq): seq, run_id, created_at, started_at
    and late_seconds (the gap between the two in whole seconds, rounded down).
    """
    arrivals = visit_arrivals(spark, data_dir).select("seq", RUN, "created_at")
    runs = load_runs(spark, data_dir).select(RUN, "started_at")
    joined = arrivals.join(runs, on=RUN)
    late = one_per_arrival(joined.filter(F.col("created_at") < F.col("started_at")))
    return late.select(
        "seq",
        RUN,
        "created_at",
        "started_at",
        F.floor((F.unix_micros("started_at") - F.unix_micros("created_at")) / F.lit(1_000_000))
        .cast("long")
        .alias("late_seconds"),
    )
