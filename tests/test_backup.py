"""Backups hold the same rows in whatever order, and a changed row makes a restore fail."""

from __future__ import annotations

import pytest

from serialstore.plans.load import plain_append
from serialstore.sources.backup import DamagedCopy, back_up, fingerprint, restore
from serialstore.sources.tables import TableExistsError, append_segment, read_table
from serialstore.spec import NOTES


def test_fingerprints_tell_rows_apart_but_not_their_order(spark):
    rows = [(1, "a"), (2, None), (2, None), (None, "2")]
    of = lambda rows: fingerprint(spark.createDataFrame(rows, "id long, text string"))
    assert of(rows) == of(rows[::-1])
    others = ([*rows[:3], (None, "3")], rows[:3], [(1, "a"), (2, None), (None, "2"), (None, "2")], [(1, None), *rows[1:]])
    assert len({of(rows), *map(of, others)}) == 5


def test_a_restored_table_goes_on_with_new_ids(spark, tmp_path):
    notes, backup = str(tmp_path / "notes"), str(tmp_path / "backup")
    plain_append(spark, NOTES, spark.createDataFrame([("a",), ("b",), (None,)], "text STRING"), notes, order_by="text")
    back_up(spark, {"notes": (NOTES, notes)}, backup)
    place = str(tmp_path / "restored")
    assert [tuple(r) for r in restore(spark, {"notes": NOTES}, backup, place).collect()] == [("notes", 3, 4)]
    plain_append(spark, NOTES, spark.createDataFrame([("new",)], "text STRING"), f"{place}/notes")
    assert max(r.id for r in read_table(spark, NOTES, f"{place}/notes").collect()) == 4
    with pytest.raises(TableExistsError):
        restore(spark, {"notes": NOTES}, backup, place)
    append_segment(spark.createDataFrame([(9, "slipped in")], NOTES.schema), NOTES, f"{backup}/notes")
    with pytest.raises(DamagedCopy):
        restore(spark, {"notes": NOTES}, backup, str(tmp_path / "again"))
