"""Reports over a loaded store: daily growth, client releases, and contacts by email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serialstore.plans.audits import load_accounts
from serialstore.plans.common import given_table
from serialstore.plans.signups import loaded_users
from serialstore.plans.visits import loaded_visits
from serialstore.spec import CONTACTS


def growth_by_day(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Per UTC date with a new user or visit: the new rows and the totals up to that date."""
    created = users.select("created_at", F.lit(1).alias("user"), F.lit(0).alias("visit")).unionByName(
        visits.select("created_at", F.lit(0).alias("user"), F.lit(1).alias("visit"))
    )
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
    days = created.groupBy(utc_day.alias("day")).agg(
        F.sum("user").cast("long").alias("new_users"), F.sum("visit").cast("long").alias("new_visits")
    )
    # One row per calendar day, so this window stays small however large the tables are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "*",
        F.sum("new_users").over(so_far).alias("total_users"),
        F.sum("new_visits").over(so_far).alias("total_visits"),
    )


def store_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How users and visits grew day by day, counting stored and newly loaded rows."""
    return growth_by_day(
        loaded_users(spark, data_dir, "growth_users"), loaded_visits(spark, data_dir, "growth_visits")
    )


def client_release_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client version and target table: its runs, hosts, rejected runs, bad arrivals and rows added.

    A version whose clients send bad data shows as rejected runs.  Runs without a
    version form a group of their own.
    """
    counts = {"arrivals": "rows", "bad_arrivals": "bad_rows", "inserted": "inserted"}
    return load_accounts(spark, data_dir).groupBy("app_version", "target").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("host").alias("hosts"),
        F.min("started_at").alias("first_run_at"),
        F.max("started_at").alias("last_run_at"),
        F.count_if(~F.col("accepted")).alias("rejected_runs"),
        *[F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(name) for name, column in counts.items()],
    )


def contacts_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many contacts carry each email; those without one are counted under null."""
    return given_table(spark, CONTACTS, data_dir).groupBy("email").agg(F.count(F.lit(1)).alias("contacts"))
