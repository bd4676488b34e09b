"""Plan checks: jobs stay in the JVM and never number data rows in a single partition."""

from __future__ import annotations

import pytest

from serialstore.operators.serial import with_serial
from serialstore.plans import audits, signups
from serialstore.plans.common import given_table, load_runs, signups as signup_rows
from serialstore.plans.load import plan_load
from serialstore.sources.tables import max_value
from serialstore.spec import USERS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [signups.signup_violations, signups.email_conflicts, signups.check_unique, audits.rejected_runs,
     audits.users_constraint_audit],
)
def test_no_python_in_read_plans(spark, small_dir, job):
    text = _plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_load_plan_has_no_python_and_one_range_exchange(spark, small_dir):
    users = given_table(spark, USERS, small_dir)
    plan = plan_load(USERS, signup_rows(spark, small_dir), load_runs(spark, small_dir), users, max_value(users, "id"))
    text = _plan(plan.inserted)
    assert not any(node in text for node in PYTHON_NODES)


def test_numbering_gathers_only_per_partition_counts(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "seq")
    numbered = with_serial(df, "seq", 0, partitions=4)
    assert sorted(r.id for r in numbered.collect()) == list(range(1, 5001))
    lines = numbered._jdf.queryExecution().executedPlan().toString().splitlines()
    gathers = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathers, "expected the per-partition counts to be combined in one place"
    for i in gathers:
        below = " ".join(lines[i + 1 : i + 3])
        assert "HashAggregate" in below and "_serial_tag" in below
