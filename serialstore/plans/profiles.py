"""What later sign-ups say about users: the users table keeps only the first name and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.operators.keyed import key_conflicts
from serialstore.operators.serial import with_rank
from serialstore.plans.common import given_table, load_runs, signups
from serialstore.plans.load import ORDER, RUN
from serialstore.plans.signups import accepted_arrivals, loaded_users
from serialstore.session import WorkTables
from serialstore.spec import USERS


def profile_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each user's name and age, and the time it held.

    ``changes`` holds user_id, seq, full_name, age and valid_from; those that change nothing
    open no version.  Rows are compared with their neighbours in one global order, so a user
    with very many changes is spread over tasks.
    """
    own = users.select(F.col("id").alias("user_id"), F.lit(None).cast("long").alias(ORDER), "full_name", "age", F.col("created_at").alias("valid_from"))
    at = F.struct("user_id", F.col(ORDER).isNotNull().alias("later"), ORDER)
    said = with_rank(own.unionByName(changes).withColumn("_at", at), "_at", "_place")
    before = said.select(F.col("_place") + 1, F.struct("user_id", "full_name", "age")).toDF("_place", "_before")
    new = ~F.struct("user_id", "full_name", "age").eqNullSafe(F.col("_before"))
    versions = with_rank(said.join(before, "_place", "left").filter(new).drop("_place", "_before"), "_at", "_place")

    first = versions.filter(F.col(ORDER).isNull()).select("user_id", F.col("_place").alias("_first"))
    after = versions.select(F.col("_place") - 1, "user_id", "valid_from").toDF("_place", "_user", "_until")
    return versions.join(first, "user_id").join(after, "_place", "left").select(
        "user_id",
        (F.col("_place") - F.col("_first") + 1).alias("version"),
        "full_name",
        F.col("age").cast("int").alias("age"),
        "valid_from",
        F.when(F.col("_user") == F.col("user_id"), F.col("_until")).alias("valid_to"),
    )


def users_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the sign-up load, a history table of each user's names and ages, with skipped sign-ups as later versions."""
    work = WorkTables(spark, "users_profile_history")
    users = loaded_users(spark, data_dir, "users_profile_history")
    accepted = accepted_arrivals(signups(spark, data_dir), "email", "full_name", "age")
    skipped = work.save(key_conflicts(accepted, given_table(spark, USERS, data_dir), "email", [RUN, ORDER], ORDER))
    holders = users.select(F.col("id").alias("user_id"), "email")
    started = load_runs(spark, data_dir).select(RUN, F.col("started_at").alias("valid_from"))
    changes = skipped.join(holders, "email").join(started, RUN, "left")
    return work.save(profile_versions(users, changes.select("user_id", ORDER, "full_name", "age", "valid_from")))
