"""Moving the unkeyed contacts into the users table, which keeps one row per email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.operators.serial import with_serial
from serialstore.plans.common import given_table
from serialstore.plans.load import ORDER, RUN, checked_rows, load
from serialstore.plans.signups import loaded_users_table
from serialstore.session import WorkTables
from serialstore.sources.tables import read_table
from serialstore.spec import CONTACTS, LOAD_RUNS, USERS


def move_contacts(spark: SparkSession, contacts: DataFrame, users_path: str, load_name: str | None = None) -> DataFrame:
    """Load ``contacts`` (id, name, email) into the users table and say who holds each one's email.

    Contacts apply in id order, as one run.  One that breaks a rule of the users table is
    set aside and draws no id.  Returns contact_id, outcome (inserted, known or set aside),
    user_id, the user that has exactly this email now, and drawn_id, the contact's own id in
    users, used up even if it was not inserted; both are null if it was set aside.
    """
    as_signups = contacts.select(F.lit(1).alias(RUN), F.col("id").alias(ORDER), F.col("name").alias("full_name"), "email")
    checked = WorkTables(spark, "contacts").save(checked_rows(as_signups, USERS).select(RUN, ORDER, "full_name", "email", "bad"))
    runs = spark.createDataFrame([(1, "users", None, None, None)], LOAD_RUNS).withColumn("started_at", F.current_timestamp())
    result = load(spark, USERS, checked.filter("not bad").drop("bad"), runs, users_path, load_name=load_name)

    good = checked.filter("not bad")
    numbered = with_serial(good.select(ORDER), ORDER, result.last_id - good.count(), "drawn_id")
    added = result.rows.select(ORDER, F.lit("inserted").alias("outcome"))
    holders = read_table(spark, USERS, users_path).select(F.col("id").alias("user_id"), "email")
    found = good.join(holders, "email").join(numbered, ORDER).join(added, ORDER, "left")
    outcome = F.coalesce("outcome", F.lit("known")).alias("outcome")
    known = found.select(F.col(ORDER).alias("contact_id"), outcome, "user_id", "drawn_id")
    none = F.lit(None).cast("long")
    aside = checked.filter("bad").select(ORDER, F.lit("set aside"), none, none)
    return known.union(aside)


def contacts_into_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the sign-up load, move all contacts into users; one row per contact with the user that has its email."""
    path = loaded_users_table(spark, data_dir, "contacts_into_users")
    moved = move_contacts(spark, given_table(spark, CONTACTS, data_dir), path, load_name="contacts")
    return moved.select("contact_id", "outcome", "user_id")
