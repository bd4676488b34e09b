"""The load job's rules on small batches built here (names and emails are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from serialstore.plans.load import LoadNameUsed, LoadRejected, load, plain_append, plan_load
from serialstore.plans.signups import load_together
from serialstore.session import shared_dir
from serialstore.sources.tables import (
    TableExistsError,
    TableMissingError,
    append_segment,
    create_table,
    read_table,
)
from serialstore.spec import LOAD_RUNS, NOTES, SIGNUP_BATCH, USERS, VISIT_BATCH, VISITS

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)

def _table(name: str) -> str:
    return f"{tempfile.mkdtemp(prefix='serialstore-test-')}/{name}"


def _runs(spark, *run_ids, target="users"):
    rows = [(r, target, T0 + dt.timedelta(hours=r), "abcdef012345", "v1") for r in run_ids]
    return spark.createDataFrame(rows, LOAD_RUNS)


def _signups(spark, rows):
    return spark.createDataFrame(rows, SIGNUP_BATCH)


def _people(spark, *emails, run_id=1, first_seq=1):
    """One sign-up for each email, in this order."""
    return _signups(spark, [(run_id, first_seq + i, f"Owner of {e}", e, 30 + i) for i, e in enumerate(emails)])


def _users(spark, path):
    return sorted(read_table(spark, USERS, path).collect(), key=lambda r: r.id)


def test_the_first_load_numbers_from_one(spark):
    path = _table("users")
    result = load(spark, USERS, _people(spark, "a@x", "b@x", "c@x"), _runs(spark, 1), path)
    rows = _users(spark, path)
    assert [(r.id, r.email) for r in rows] == [(1, "a@x"), (2, "b@x"), (3, "c@x")]
    assert {r.created_at for r in rows} == {T0 + dt.timedelta(hours=1)}
    assert sorted(r.id for r in result.rows.collect()) == [1, 2, 3]


def test_a_repeated_batch_inserts_nothing_but_uses_ids(spark):
    path = _table("users")
    batch, runs = _people(spark, "a@x", "b@x"), _runs(spark, 1)
    load(spark, USERS, batch, runs, path, load_name="a")
    again = load(spark, USERS, batch, runs, path, load_name="b")
    assert again.rows.count() == 0
    assert len(_users(spark, path)) == 2
    assert again.last_id == 4


def test_no_id_is_drawn_twice(spark):
    path = _table("users")
    load(spark, USERS, _people(spark, "a@x", "a@x"), _runs(spark, 1), path)
    load(spark, USERS, _signups(spark, [(2, 3, None, "bad@x", 1)]), _runs(spark, 2), path)
    load(spark, USERS, _people(spark, "b@x", run_id=3, first_seq=4), _runs(spark, 3), path)
    # Id 2 went to the skipped copy and id 3 to the rejected run.
    assert [(r.id, r.email) for r in _users(spark, path)] == [(1, "a@x"), (4, "b@x")]


def test_skipped_rows_use_up_ids_first_arrival_wins(spark):
    path = _table("users")
    batch = _signups(spark, [(1, 1, "A", "a@x", 1), (1, 2, "B", "b@x", 2), (1, 3, "A2", "a@x", 3), (1, 4, "C", "c@x", 4)])
    load(spark, USERS, batch, _runs(spark, 1), path)
    assert [(r.id, r.full_name) for r in _users(spark, path)] == [(1, "A"), (2, "B"), (4, "C")]


def test_known_email_keeps_stored_row_and_case_matters(spark):
    path = _table("users")
    load(spark, USERS, _people(spark, "kept@x"), _runs(spark, 1, 2), path, load_name="first")
    batch = _signups(spark, [(2, 10, "Newcomer", "kept@x", 77), (2, 11, "Capital", "Kept@x", 30)])
    load(spark, USERS, batch, _runs(spark, 1, 2), path, load_name="more")
    assert [(r.full_name, r.email) for r in _users(spark, path)] == [("Owner of kept@x", "kept@x"), ("Capital", "Kept@x")]


def test_bad_row_rejects_whole_run_only(spark):
    path = _table("users")
    batch = _signups(
        spark,
        [(1, 1, "Good", "g@x", 20), (1, 2, None, "n@x", 20), (2, 3, "Fine", "f@x", 2147483648), (3, 4, "Ok", "o@x", None)],
    )
    load(spark, USERS, batch, _runs(spark, 1, 2, 3), path)
    assert [r.email for r in _users(spark, path)] == ["o@x"]
    plan = plan_load(USERS, batch, _runs(spark, 1, 2, 3), spark.createDataFrame([], USERS.schema), 0)
    verdicts = {r.run_id: r.accepted for r in plan.runs.collect()}
    assert verdicts == {1: False, 2: False, 3: True}


def test_length_limit_and_trailing_space_cut(spark):
    path = _table("users")
    exact = "Я" * 120
    batch = _signups(
        spark,
        [(1, 1, exact, "a@x", 1), (2, 2, "Я" * 121, "b@x", 1), (3, 3, exact + "   ", "c@x", 1), (4, 4, "x", "d@x" + " " * 130, 1)],
    )
    load(spark, USERS, batch, _runs(spark, 1, 2, 3, 4), path)
    rows = {r.email: r.full_name for r in _users(spark, path)}
    assert rows["a@x"] == exact
    assert "b@x" not in rows
    assert rows["c@x"] == exact
    assert ("d@x" + " " * 117) in rows


def test_columns_matched_by_name_and_missing_ones_null(spark):
    path = _table("users")
    batch = spark.createDataFrame([("e@x", 1, 1, "Name")], "email STRING, seq BIGINT, run_id BIGINT, full_name STRING")
    load(spark, USERS, batch, _runs(spark, 1), path)
    row = _users(spark, path)[0]
    assert (row.full_name, row.email, row.age) == ("Name", "e@x", None)


def test_visit_messages_repeat_and_default_time(spark):
    path = _table("visits")
    explicit = dt.datetime(2023, 1, 2, 3, 4, 5)
    batch = spark.createDataFrame(
        [(1, 1, "same", None), (1, 2, "same", explicit), (1, 2, "same", explicit), (2, 3, None, None), (3, 4, "  ", None)],
        VISIT_BATCH,
    )
    load(spark, VISITS, batch, _runs(spark, 1, 2, 3, target="visits"), path)
    rows = sorted(read_table(spark, VISITS, path).collect(), key=lambda r: r.id)
    assert [(r.id, r.message) for r in rows] == [(1, "same"), (2, "same"), (4, "  ")]
    assert rows[0].created_at == T0 + dt.timedelta(hours=1) and rows[1].created_at == explicit


def test_restart_after_commit_without_log_row(spark):
    path = _table("visits")
    rows = [(r, s, f"m{s}", None) for r, s in [(1, 1), (1, 2), (2, 3), (3, 4), (3, 5), (4, 6)]]
    batch = spark.createDataFrame(rows, VISIT_BATCH)
    runs = _runs(spark, 1, 2, 3, 4, target="visits")
    load(spark, VISITS, batch, runs, path, load_name="v", commits=4, through_run=2)
    # A commit of run 3 that reached the table before its log row did.
    landed = spark.createDataFrame([(4, "m4", T0)], VISITS.schema)
    append_segment(landed, VISITS, path, "landed-early")
    load(spark, VISITS, batch, runs, path, load_name="v", commits=4)
    got = sorted((r.id, r.message) for r in read_table(spark, VISITS, path).collect())
    assert got == [(1, "m1"), (2, "m2"), (3, "m3"), (4, "m4"), (5, "m5"), (6, "m6")]


def test_plain_append_fails_on_known_key(spark):
    path = _table("users")
    load(spark, USERS, _people(spark, "kept@x"), _runs(spark, 1), path)
    again = spark.createDataFrame([(99, "X", "kept@x", 1, T0), (100, "Y", "new@x", 1, T0)], USERS.schema)
    with pytest.raises(LoadRejected):
        plain_append(spark, USERS, again, path)
    assert [r.email for r in _users(spark, path)] == ["kept@x"]


def test_create_rules_and_missing_table(spark):
    path = _table("notes")
    with pytest.raises(TableMissingError):
        read_table(spark, VISITS, path)
    assert create_table(spark, VISITS, path)
    assert not create_table(spark, USERS, path)
    with pytest.raises(TableExistsError):
        create_table(spark, VISITS, path, if_not_exists=False)
    assert read_table(spark.newSession(), VISITS, path).count() == 0


def test_batches_of_several_writers_keep_emails_unique(spark):
    path = _table("users")
    create_table(spark, USERS, path)
    rows = [(1 + i % 3, i, f"N{i}", f"e{i % 7}@x", 20) for i in range(1, 40)]
    load_together(spark, [_signups(spark, rows[i::3]) for i in range(3)], _runs(spark, 1, 2, 3), path)
    got = _users(spark, path)
    assert len(got) == 7 and len({r.email for r in got}) == 7
    assert len({r.id for r in got}) == 7
    # Runs apply in run order: run 1 (seqs 3, 6, 9, ...) brings every email first.
    assert sorted(r.full_name for r in got) == sorted(f"N{i}" for i in range(3, 22, 3))


def test_a_load_name_stands_for_one_batch(spark, tmp_path):
    path = str(tmp_path / "users")
    load(spark, USERS, _people(spark, "a@x", "b@x"), _runs(spark, 1), path, load_name="nightly")
    before = _users(spark, path)
    # Other arrival numbers, and other people under the same numbers.
    for other in (_people(spark, "a@x", "b@x", first_seq=100), _people(spark, "c@x", "d@x")):
        with pytest.raises(LoadNameUsed):
            load(spark, USERS, other, _runs(spark, 1), path, load_name="nightly")
    assert _users(spark, path) == before


def test_stops_around_a_commit_change_nothing(spark, tmp_path):
    batch, runs, path = _people(spark, "a@x", "b@x", "a@x"), _runs(spark, 1), str(tmp_path / "users")
    result = load(spark, USERS, batch, runs, path, load_name="a")
    whole = _users(spark, path)
    # After the commit: a restart finds it finished.
    load(spark, USERS, batch, runs, path, load_name="a")
    assert _users(spark, path) == whole
    # During the commit: without its end mark the segment is not read, and a restart writes it again.
    (Path(result.segments[0]) / "_SUCCESS").unlink()
    assert _users(spark, path) == []
    load(spark, USERS, batch, runs, path, load_name="a")
    assert _users(spark, path) == whole


def test_another_load_between_stop_and_restart_takes_other_ids(spark, tmp_path):
    path = str(tmp_path / "visits")
    batch = spark.createDataFrame([(r, r, f"m{r}", None) for r in (1, 2, 3)], VISIT_BATCH)
    runs = _runs(spark, 1, 2, 3, target="visits")
    load(spark, VISITS, batch, runs, path, load_name="first", through_run=2)
    load(spark, VISITS, batch, runs, path, load_name="second")
    load(spark, VISITS, batch, runs, path, load_name="first")
    rows = sorted((r.id, r.message) for r in read_table(spark, VISITS, path).collect())
    assert rows == [(1, "m1"), (2, "m2"), (3, "m3"), (4, "m1"), (5, "m2"), (6, "m3")]


def test_a_load_leaves_no_staging_tables(spark, tmp_path):
    staged = lambda: {str(p) for p in Path(shared_dir(spark)).rglob("*.parquet")}
    before = staged()
    batch = _signups(spark, [(r, r, f"N{r}", f"e{r}@x", 20) for r in range(1, 9)])
    result = load(spark, USERS, batch, _runs(spark, *range(1, 9)), str(tmp_path / "users"), commits=3)
    assert staged() == before
    assert sorted(r.seq for r in result.rows.collect()) == list(range(1, 9))


def test_plain_append_draws_ids_and_checks_every_rule(spark, tmp_path):
    notes, users = str(tmp_path / "notes"), str(tmp_path / "users")
    plain_append(spark, NOTES, spark.createDataFrame([("hello",), ("again",)], "text STRING"), notes, order_by="text")
    plain_append(spark, NOTES, spark.createDataFrame([(None,)], "text STRING"), notes)
    stored = lambda: sorted((r.id, r.text) for r in read_table(spark, NOTES, notes).collect())
    assert stored() == [(1, "again"), (2, "hello"), (3, None)]
    for rows in ([(3, "taken")], [(7, "twice"), (7, "twice")], [(None, "no id")]):
        with pytest.raises(LoadRejected):
            plain_append(spark, NOTES, spark.createDataFrame(rows, NOTES.schema), notes)
    assert len(stored()) == 3
    columns = "full_name STRING, email STRING"
    plain_append(spark, USERS, spark.createDataFrame([("Вера" + " " * 130, "v@x")], columns), users)
    with pytest.raises(LoadRejected):
        plain_append(spark, USERS, spark.createDataFrame([("Лев", "l@x"), (None, "n@x")], columns), users)
    only = _users(spark, users)
    assert len(only) == 1 and len(only[0].full_name) == 120 and only[0].created_at is not None
