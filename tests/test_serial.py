"""Serial numbering and running sums match a row-at-a-time model, whatever the partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from serialstore.operators.serial import with_rank, with_running_sum, with_serial


def test_dense_increasing_ids_after_start(spark):
    df = spark.createDataFrame([(s,) for s in [50, 7, 1000, 3, 12]], "seq BIGINT")
    got = {r.seq: r.id for r in with_serial(df, "seq", 100, partitions=3).collect()}
    assert got == {3: 101, 7: 102, 12: 103, 50: 104, 1000: 105}


def test_copies_collapse_when_asked(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (5, "b"), (9, "c"), (5, "b")], "seq BIGINT, v STRING")
    got = sorted((r.seq, r.id) for r in with_serial(df, "seq", 0, dedupe=True, partitions=2).collect())
    assert got == [(1, 1), (5, 2), (9, 3)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seqs=st.sets(st.integers(min_value=-(2**40), max_value=2**40), min_size=0, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
    start=st.integers(min_value=0, max_value=10**6),
)
def test_rank_matches_sorted_order(spark, seqs, parts, start):
    df = spark.createDataFrame([(s,) for s in seqs], "seq BIGINT")
    got = {r.seq: r.id for r in with_serial(df, "seq", start, partitions=parts).collect()}
    assert got == {s: start + i + 1 for i, s in enumerate(sorted(seqs))}


def test_running_sum_matches_prefix_sums(spark):
    rows = [(k, v) for k, v in zip([9, 2, 30, 4, 17, 8], [5, 1, 2, 7, 3, 4])]
    df = spark.createDataFrame(rows, "k BIGINT, v BIGINT")
    got = {r.k: r.total for r in with_running_sum(df, "k", "v", "total", partitions=3).collect()}
    running, expected = 0, {}
    for k, v in sorted(rows):
        running += v
        expected[k] = running
    assert got == expected


def test_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "id BIGINT")
    assert with_rank(df, "id").collect() == []
