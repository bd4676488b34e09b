"""Streaming ingestion equals the batch load, drops late copies and survives a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from serialstore.plans.load import load
from serialstore.sources.tables import create_table, read_table
from serialstore.spec import LOAD_RUNS, SIGNUP_BATCH, USERS
from serialstore.streaming.ingest import finished_steps, ingest_folder, micro_batch_loader, release_last_run

T0 = dt.datetime(2024, 6, 1, 8, 0, 0)


def _write_file(spark, rows, folder, n):
    out = f"{folder}/tmp{n}"
    spark.createDataFrame(rows, SIGNUP_BATCH).coalesce(1).write.parquet(out)
    part = sorted(glob.glob(f"{out}/part-*.parquet"))[0]
    final = f"{folder}/in-{n:03d}.parquet"
    os.link(part, final)
    os.utime(final, (1_000_000 + n, 1_000_000 + n))


def test_stream_matches_batch_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="serialstore-stream-")
    source = f"{root}/incoming"
    os.makedirs(source)
    runs = spark.createDataFrame([(r, "users", T0 + dt.timedelta(hours=r), "h", None) for r in (1, 2, 3)], LOAD_RUNS)
    files = [
        [(1, 1, "A", "a@x", 30), (1, 2, "B", "b@x", 31)],
        # Run 2 holds a bad row (null name): rejected whole, its ids still drawn.
        [(2, 3, None, "c@x", 32), (2, 4, "D", "d@x", 33)],
        # A late copy of seq 2 and a repeated email: neither inserts anything.
        [(1, 2, "B", "b@x", 31), (3, 5, "A again", "a@x", 40), (3, 6, "E", "e@x", 41)],
    ]
    table = f"{root}/users"
    checkpoint = f"{root}/checkpoint"
    glob_path = f"{source}/in-*.parquet"
    _write_file(spark, files[0], source, 0)
    ingest_folder(spark, USERS, glob_path, SIGNUP_BATCH, runs, table, checkpoint, name="s")
    for n in (1, 2):
        _write_file(spark, files[n], source, n)
    ingest_folder(spark, USERS, glob_path, SIGNUP_BATCH, runs, table, checkpoint, name="s", source_ended=True)

    streamed = sorted((r.id, r.email) for r in read_table(spark, USERS, table).collect())
    assert streamed == [(1, "a@x"), (2, "b@x"), (6, "e@x")]

    batch_table = f"{root}/users_batch"
    all_rows = spark.createDataFrame([r for f in files for r in f], SIGNUP_BATCH)
    load(spark, USERS, all_rows, runs, batch_table)
    assert sorted((r.id, r.email) for r in read_table(spark, USERS, batch_table).collect()) == streamed


def _batches(spark, table, *batches):
    """Apply micro-batches of sign-ups one after the other."""
    create_table(spark, USERS, table)
    runs = spark.createDataFrame([(r, "users", T0, "h", None) for r in range(1, 10)], LOAD_RUNS)
    for number, rows in enumerate(batches):
        micro_batch_loader(USERS, runs, table, "s")(spark.createDataFrame(rows, SIGNUP_BATCH), number)
    return runs


def _stored(spark, table):
    return sorted((r.id, r.email) for r in read_table(spark, USERS, table).collect())


def test_replayed_micro_batch_is_skipped(spark, tmp_path):
    table, rows = str(tmp_path / "users"), [(1, 1, "A", "a@x", 1), (1, 2, "B", "b@x", 2), (2, 3, "C", "c@x", 3)]
    _batches(spark, table, rows)
    runs = _batches(spark, table, rows)
    assert _stored(spark, table) == [(1, "a@x"), (2, "b@x")]
    release_last_run(spark, USERS, SIGNUP_BATCH, runs, table, "s")
    release_last_run(spark, USERS, SIGNUP_BATCH, runs, table, "s")
    assert _stored(spark, table) == [(1, "a@x"), (2, "b@x"), (3, "c@x")]


def test_a_run_over_two_files_is_judged_whole(spark, tmp_path):
    table = str(tmp_path / "users")
    first = [(1, 1, "A", "a@x", 1), (2, 2, "B", "b@x", 2)]
    # A null name in the second file takes out the whole run 2.
    _batches(spark, table, first, [(2, 3, None, "c@x", 3), (3, 4, "D", "d@x", 4)], [(4, 5, "E", "e@x", 5)])
    assert _stored(spark, table) == [(1, "a@x"), (4, "d@x")]


def test_a_stop_before_the_segment_ends_undoes_the_micro_batch(spark, tmp_path):
    table = str(tmp_path / "users")
    batches = [[(1, 1, "A", "a@x", 1), (2, 3, "C", "c@x", 3)], [(1, 2, "B", "b@x", 2), (3, 4, "D", "d@x", 4)]]
    _batches(spark, table, *batches)
    whole = _stored(spark, table)
    last = finished_steps(spark, table, "s")[-1]
    os.unlink(f"{table}/segment={last.segment}/_SUCCESS")
    assert _stored(spark, table) == [(1, "a@x")]
    _batches(spark, table, *batches)
    assert _stored(spark, table) == whole == [(1, "a@x"), (2, "b@x"), (3, "c@x")]


def test_a_load_between_two_micro_batches_shares_no_id(spark, tmp_path):
    table = str(tmp_path / "users")
    runs = _batches(spark, table, [(1, 1, "A", "a@x", 1), (2, 2, "B", "b@x", 2)])
    load(spark, USERS, spark.createDataFrame([(9, 1, "L", "l@x", 1), (9, 2, "L", "l@x", 1)], SIGNUP_BATCH), runs, table)
    _batches(spark, table, [], [(3, 3, "C", "c@x", 3)])
    assert _stored(spark, table) == [(1, "a@x"), (2, "l@x"), (4, "b@x")]


def test_a_second_folder_with_its_own_checkpoint_is_loaded(spark, tmp_path):
    table = str(tmp_path / "users")
    runs = spark.createDataFrame([(r, "users", T0, "h", None) for r in (1, 2)], LOAD_RUNS)
    for r in (1, 2):
        rows = [(r, 2 * r - 1, f"A{r}", f"a{r}@x", 30), (r, 2 * r, f"B{r}", f"b{r}@x", 31)]
        source, checkpoint = str(tmp_path / f"incoming-{r}"), str(tmp_path / f"checkpoint-{r}")
        spark.createDataFrame(rows, SIGNUP_BATCH).write.parquet(source)
        for _ in range(2):
            ingest_folder(spark, USERS, source, SIGNUP_BATCH, runs, table, checkpoint, name="s", source_ended=True)
    assert _stored(spark, table) == [(1, "a1@x"), (2, "b1@x"), (3, "a2@x"), (4, "b2@x")]


def test_many_waiting_files_take_few_micro_batches(spark, tmp_path):
    source, table = tmp_path / "incoming", str(tmp_path / "users")
    source.mkdir()
    runs = spark.createDataFrame([(r, "users", T0, "h", None) for r in range(1, 12)], LOAD_RUNS)
    for n in range(11):
        _write_file(spark, [(n + 1, n + 1, "A", f"{n // 2}@x", 30)], str(source), n)
    glob_path = f"{source}/in-*.parquet"
    ingest_folder(spark, USERS, glob_path, SIGNUP_BATCH, runs, table, str(tmp_path / "checkpoint"), name="s", source_ended=True)
    assert _stored(spark, table) == [(2 * n + 1, f"{n}@x") for n in range(6)]
    # Four for the files and one for the last run.
    assert len(finished_steps(spark, table, "s")) == 5
