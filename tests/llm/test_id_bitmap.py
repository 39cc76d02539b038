"""Rows are set aside by id before a join, and none that the join needs."""

from strata.llm.id_bitmap import part_by_ids


def test_rows_that_a_join_needs_are_never_set_aside(spark):
    ids = [None, -5, 0, *range(7, 70_000, 700)]
    rows = spark.createDataFrame([(i, f"text {i}") for i in [None, *range(-50, 5000), 7, 2**62]], "id long, text string")
    maybe, never = (sorted(x.collect(), key=str) for x in part_by_ids(rows, "id", spark.createDataFrame([(i,) for i in ids], "other long")))
    assert sorted(maybe + never, key=str) == sorted(rows.collect(), key=str)
    assert not {r.id for r in never} & set(ids)
    assert len(maybe) < 30  # all others stay out of the join


def test_no_ids_set_every_row_aside(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "id long, text string")
    maybe, never = part_by_ids(rows, "id", spark.createDataFrame([], "id long"))
    assert maybe.count() == 0 and never.count() == 2
