"""Folding a change log: any split into snapshot and later changes gives the same rows."""

from __future__ import annotations

import pytest

from shelfline.streaming import maintained

# (change_id, asin, removed, value), stored out of order: "a" returns after a
# removal, "b" ends removed, "c" ends with a NULL value, "d" was never there.
LOG = [
    (5, "a", False, 3), (1, "a", False, 1), (3, "a", True, None), (2, "b", False, 7),
    (6, "b", True, None), (4, "c", False, 9), (7, "c", False, None), (8, "d", True, None),
]
DDL = "change_id long, asin string, removed boolean, value long"


@pytest.mark.parametrize("upto", [1, 3, 6, 8])
def test_snapshot_and_later_changes(spark, scratch, upto):
    log = spark.createDataFrame(LOG, DDL)
    assert maintained.compact_changes(log, scratch, ["asin"], upto=upto) == upto
    expected = {("a", 3), ("c", None)}
    assert {tuple(r) for r in maintained.rows_after_changes(log, scratch, ["asin"]).collect()} == expected
    # The snapshot stands for the folded changes: they are not needed any more.
    later = log.where(f"change_id > {upto}")
    assert {tuple(r) for r in maintained.rows_after_changes(later, scratch, ["asin"]).collect()} == expected


def test_empty_log(spark, scratch):
    log = spark.createDataFrame([], DDL)
    assert maintained.compact_changes(log, scratch, ["asin"]) is None
    assert maintained.rows_after_changes(log, scratch, ["asin"]).count() == 0
