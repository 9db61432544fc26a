"""Keyed reconciliation: golden cases, edge semantics and count laws."""

import math

from hypothesis import given, settings, strategies as st

from tessera.operators import reconcile
from tessera.operators.reconcile import ReconSpec

SCHEMA = "k string, y int, a double, b string"
SPEC = ReconSpec(("k", "y"), ("a", "b"), "L", "R")


def frames(spark, left, right):
    return spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)


def test_only_sides_keep_null_keys_and_repeats(spark):
    left, right = frames(spark, [("x", 1, 1.0, "p"), ("x", 1, 1.0, "p"), (None, 1, 2.0, "q"), ("x ", 1, 3.0, "r")],
                         [("x", 1, 1.0, "p"), (None, 1, 2.0, "q")])
    only_l = reconcile.only_left(left, right, SPEC).collect()
    assert sorted((r.k or "", r.y) for r in only_l) == [("", 1), ("x ", 1)]
    assert reconcile.only_right(left, right, SPEC).count() == 1


def test_mismatch_text_in_spec_order_with_null_and_nan(spark):
    left, right = frames(spark, [("a", 1, float("nan"), "u"), ("b", 1, None, None), ("c", 1, 1.0, "USA")],
                         [("a", 1, float("nan"), "u"), ("b", 1, None, None), ("c", 1, None, "usa")])
    got = {r["L_k"]: r["mismatch"] for r in reconcile.matched_pairs(left, right, SPEC).collect()}
    assert got == {"a": "a", "b": "", "c": "a,b"}


def test_repeated_keys_pair_every_row(spark):
    left, right = frames(spark, [("x", 1, 1.0, "p")] * 2 + [("x", 1, 2.0, "p")],
                         [("x", 1, 1.0, "p")] * 2)
    assert reconcile.matched_pairs(left, right, SPEC).count() == 6
    c = reconcile.pair_counts(left, right, SPEC).first()
    assert (c.pairs, c.matching) == (6, 4)


def test_stacked_has_left_row_first_per_key(spark):
    left, right = frames(spark, [("b", 1, 1.0, "p"), ("a", 1, 1.0, "p")], [("a", 1, 2.0, "p"), ("b", 1, 1.0, "p")])
    rows = reconcile.stacked_pairs(left, right, SPEC).collect()
    assert [(r.k, r._source_table_, r.mismatch) for r in rows] == [
        ("a", "L", "a"), ("a", "R", "a"), ("b", "L", ""), ("b", "R", "")]


def test_summary_counts_stacked_rows(spark):
    left, right = frames(spark, [("a", 1, 1.0, "p"), ("b", 1, 1.0, "p"), ("c", 1, 1.0, "p")],
                         [("a", 1, 2.0, "p"), ("b", 1, 1.0, "p"), ("d", 1, 1.0, "p")])
    got = {r.particular: r.value for r in reconcile.summary(left, right, SPEC, "2026-01-01").collect()}
    assert got == {"Only in L Table": 1, "Only in R Table": 1, "Common in both": 4,
                   "Matching in Common": 2, "MisMatch in Common": 2}
    pairs = {r.particular: r.value for r in reconcile.summary(left, right, SPEC, "d", unit="pairs").collect()}
    assert pairs["Common in both"] == 2


def test_empty_key_list_and_type_clash_are_rejected(spark):
    left, right = frames(spark, [("a", 1, 1.0, "p")], [("a", 1, 1.0, "p")])
    import pytest

    with pytest.raises(ValueError):
        reconcile.only_left(left, right, ReconSpec((), ("a",)))
    other = spark.createDataFrame([("a", 1, "1.0", "p")], "k string, y int, a string, b string")
    with pytest.raises(TypeError):
        reconcile.matched_pairs(left, other, SPEC)


rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2]),
                          st.sampled_from([1.0, 2.0, None, math.nan]), st.sampled_from(["p", "P", None])),
                max_size=8)


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_counts_agree_with_brute_force(spark, left_rows, right_rows):
    left, right = frames(spark, left_rows, right_rows)

    def same(x, y):
        if isinstance(x, float) and math.isnan(x) or isinstance(y, float) and math.isnan(y):
            return False
        return x == y

    pairs = [(l, r) for l in left_rows for r in right_rows
             if l[0] is not None and l[1] is not None and l[0] == r[0] and l[1] == r[1]]
    matching = sum(1 for l, r in pairs if same(l[2], r[2]) and same(l[3], r[3]))
    matched_left = sum(1 for l in left_rows if any(l[0] is not None and l[0] == r[0] and l[1] == r[1]
                                                   for r in right_rows))
    c = reconcile.pair_counts(left, right, SPEC).first()
    assert (c.pairs, c.matching) == (len(pairs), matching)
    assert c.only_left + matched_left == len(left_rows)
    per_col = {r.column_name: r.pairs_differing for r in reconcile.column_mismatch_counts(left, right, SPEC).collect()}
    assert per_col == {"a": sum(1 for l, r in pairs if not (same(l[2], r[2]) or (l[2] is None and r[2] is None))),
                       "b": sum(1 for l, r in pairs if l[3] != r[3])}


def test_one_match_gives_all_row_results(spark):
    left, right = frames(spark, [("x", 1, 1.0, "p")] * 2 + [("y", 1, float("nan"), None), (None, 1, 2.0, "q"), ("z", None, None, None), ("l", 1, 3.0, "r")],
                         [("x", 1, 1.0, "p"), ("x", 1, None, "P"), ("y", 1, float("nan"), None), (None, 1, 2.0, "q"), ("r", 2, 3.0, "r")])
    matched = reconcile.match_all(left, right, SPEC)
    want = reconcile.only_left(left, right, SPEC), reconcile.only_right(left, right, SPEC), reconcile.matched_pairs(left, right, SPEC)
    for got, expected in zip(reconcile.split_matches(matched, SPEC), want, strict=True):
        assert got.columns == expected.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert matched._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
