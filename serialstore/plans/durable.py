"""Durable tables: write a table at a fixed location and read it back from a new session.

A table lives in its folder, not in a session: creating it again finds it and
keeps it as it is (whatever schema the new call declares), a strict create of
an existing table fails, and a session that never saw it reads the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from serialstore.plans.common import given_table, staged_table
from serialstore.plans.signups import loaded_users_table
from serialstore.plans.visits import run_visit_load
from serialstore.session import workspace
from serialstore.sources.backup import back_up, restore
from serialstore.sources.tables import TableExistsError, create_table, read_table
from serialstore.spec import CONTACTS, NOTES, USERS, VISITS, TableSpec


def keep_durably(spark: SparkSession, spec: TableSpec, rows: DataFrame, path: str) -> DataFrame:
    """Create the table at ``path`` from ``rows`` if absent, check create rules, reopen it.

    Returns the table as read by a new session.
    """
    create_table(spark, spec, path, rows=rows)
    other = TableSpec(name=spec.name, schema=T.StructType([T.StructField("other", T.StringType())]))
    if create_table(spark, other, path):
        raise RuntimeError("create-if-absent replaced an existing table")
    try:
        create_table(spark, spec, path, if_not_exists=False)
    except TableExistsError:
        pass
    else:
        raise RuntimeError("strict create of an existing table did not fail")
    return read_table(spark.newSession(), spec, path)


def notes_volume_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notes table kept at a fixed location and read back whole from a new session."""
    path = f"{workspace(spark, 'notes_volume')}/notes"
    return keep_durably(spark, NOTES, given_table(spark, NOTES, data_dir), path)


def contacts_volume_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contacts table kept at a fixed location and read back whole from a new session."""
    path = f"{workspace(spark, 'contacts_volume')}/contacts"
    return keep_durably(spark, CONTACTS, given_table(spark, CONTACTS, data_dir), path)


def store_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the loaded store, restore it elsewhere, and return each table's rows and next id.

    Fails if a restored table differs from its original.
    """
    job = "store_backup_restore"
    specs = {"users": USERS, "visits": VISITS, "contacts": CONTACTS, "notes": NOTES}
    paths = {
        "users": loaded_users_table(spark, data_dir, job),
        "visits": run_visit_load(spark, data_dir, job)[0],
        "contacts": staged_table(spark, CONTACTS, data_dir, job),
        "notes": staged_table(spark, NOTES, data_dir, job),
    }
    place = workspace(spark, job)
    back_up(spark, {name: (specs[name], path) for name, path in paths.items()}, f"{place}/backup")
    return restore(spark, specs, f"{place}/backup", f"{place}/restored")
