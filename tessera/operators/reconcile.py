"""Keyed reconciliation of two tables.

Two snapshots of one table are matched on key columns by plain equality (a null
key never matches; repeated keys pair every left row with every right row) and
compared column by column.  Comparison is null-safe (two nulls are equal), NaN
never equals anything, and text compares exactly.

The row-level outputs (only-left, only-right, pairs, stacked pairs) are joins.
The counts (summary, per-column differences) never build the pairs: they join
per-key and per-value counts, so a key repeated millions of times costs one
aggregated row instead of a quadratic number of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType, MapType

_FLOATS = (DoubleType, FloatType)


@dataclass(frozen=True)
class ReconSpec:
    """What to reconcile: the key columns, the compared columns and the two side names."""

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    left_name: str = "Legacy"
    right_name: str = "Data_Mart"


def validate(left: DataFrame, right: DataFrame, spec: ReconSpec) -> None:
    """Reject specs that cannot be compared, before any data is read."""
    if not spec.keys:
        raise ValueError("reconciliation needs at least one key column")
    for side, frame in (("left", left), ("right", right)):
        missing = [c for c in (*spec.keys, *spec.columns) if c not in frame.columns]
        if missing:
            raise ValueError(f"{side} table has no column(s) {missing}")
    ltypes = dict(left.dtypes)
    rtypes = dict(right.dtypes)
    for c in (*spec.keys, *spec.columns):
        if ltypes[c] != rtypes[c]:
            raise TypeError(f"column {c!r} is {ltypes[c]} on the left and {rtypes[c]} on the right; "
                            "conform one side first (tessera.functions.values.conform_schema)")
        if isinstance(left.schema[c].dataType, MapType):
            raise TypeError(f"column {c!r} is a map, which cannot be compared")


def differs(a: Column, b: Column, is_float: bool) -> Column:
    """True when two values differ: null-safe, NaN unequal to everything."""
    d = ~a.eqNullSafe(b)
    if is_float:
        d = d | F.isnan(a) | F.isnan(b)
    return d


def _is_float(frame: DataFrame, column: str) -> bool:
    return isinstance(frame.schema[column].dataType, _FLOATS)


def _key_condition(left: DataFrame, right: DataFrame, keys) -> Column:
    return reduce(lambda a, b: a & b, [left[k] == right[k] for k in keys])


def only_left(left: DataFrame, right: DataFrame, spec: ReconSpec) -> DataFrame:
    """Left rows whose key matches no right row, as keys then compared columns."""
    validate(left, right, spec)
    cols = [*spec.keys, *spec.columns]
    l = left.select(*cols)
    r = right.select(*spec.keys)
    return l.join(r, _key_condition(l, r, spec.keys), "left_anti")


def only_right(left: DataFrame, right: DataFrame, spec: ReconSpec) -> DataFrame:
    """Right rows whose key matches no left row; the mirror of :func:`only_left`."""
    mirrored = ReconSpec(spec.keys, spec.columns, spec.right_name, spec.left_name)
    return only_left(right, left, mirrored)


def mismatch_column(pairs: DataFrame, spec: ReconSpec, left_prefix: str, right_prefix: str,
                    float_cols: set[str]) -> Column:
    """Comma-joined names of the compared columns that differ, in spec order; '' if none."""
    flags = [F.when(differs(pairs[f"{left_prefix}{c}"], pairs[f"{right_prefix}{c}"], c in float_cols),
                    F.lit(c)) for c in spec.columns]
    return F.concat_ws(",", *flags) if flags else F.lit("")


def matched_pairs(left: DataFrame, right: DataFrame, spec: ReconSpec) -> DataFrame:
    """Every left-right pair with equal non-null keys, both sides' values and ``mismatch``.

    Columns are ``<left_name>_<c>`` and ``<right_name>_<c>`` for the keys and the
    compared columns, then ``mismatch``.
    """
    validate(left, right, spec)
    cols = [*spec.keys, *spec.columns]
    lp, rp = f"{spec.left_name}_", f"{spec.right_name}_"
    l = left.select(*[F.col(c).alias(lp + c) for c in cols])
    r = right.select(*[F.col(c).alias(rp + c) for c in cols])
    cond = reduce(lambda a, b: a & b, [l[lp + k] == r[rp + k] for k in spec.keys])
    pairs = l.join(r, cond, "inner")
    floats = {c for c in spec.columns if _is_float(left, c)}
    return pairs.select(*[lp + c for c in cols], *[rp + c for c in cols],
                        mismatch_column(pairs, spec, lp, rp, floats).alias("mismatch"))


def match_all(left: DataFrame, right: DataFrame, spec: ReconSpec) -> DataFrame:
    """Every row of both tables, matched once: ``_l_`` and ``_r_`` hold a pair, or one of them is null.

    Rows with a null key match nothing and stay out of the join.
    """
    validate(left, right, spec)
    sides = {"_l_": left.select(F.struct(*spec.keys, *spec.columns).alias("_l_")),
             "_r_": right.select(F.struct(*spec.keys, *spec.columns).alias("_r_"))}
    keyed = {s: reduce(lambda a, b: a & b, [F.col(f"{s}.`{k}`").isNotNull() for k in spec.keys]) for s in sides}
    same = reduce(lambda a, b: a & b, [F.col(f"_l_.`{k}`") == F.col(f"_r_.`{k}`") for k in spec.keys])
    matched = sides["_l_"].where(keyed["_l_"]).join(sides["_r_"].where(keyed["_r_"]), same, "full_outer")
    for s, rows in sides.items():
        matched = matched.unionByName(rows.where(~keyed[s]), allowMissingColumns=True)
    return matched


def split_matches(matched: DataFrame, spec: ReconSpec) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The results of :func:`only_left`, :func:`only_right` and :func:`matched_pairs` from :func:`match_all`."""
    cols = [*spec.keys, *spec.columns]
    lp, rp = f"{spec.left_name}_", f"{spec.right_name}_"
    pairs = matched.where("_l_ IS NOT NULL AND _r_ IS NOT NULL").select(
        *[F.col(f"_l_.`{c}`").alias(lp + c) for c in cols], *[F.col(f"_r_.`{c}`").alias(rp + c) for c in cols])
    floats = {c for c in spec.columns if isinstance(pairs.schema[lp + c].dataType, _FLOATS)}
    return (matched.where("_r_ IS NULL").select("_l_.*"), matched.where("_l_ IS NULL").select("_r_.*"),
            pairs.withColumn("mismatch", mismatch_column(pairs, spec, lp, rp, floats)))


def stacked_pairs(left: DataFrame, right: DataFrame, spec: ReconSpec, sort: bool = True) -> DataFrame:
    """Each matched pair as two rows, left then right, tagged ``_source_table_``."""
    return stack(matched_pairs(left, right, spec), spec, sort)


def stack(pairs: DataFrame, spec: ReconSpec, sort: bool = True) -> DataFrame:
    """Pairs from :func:`matched_pairs` as two rows each.

    One pass over the pairs: both rows come out of ``inline`` over a two-element
    array, so the join is not run twice.
    """
    cols = [*spec.keys, *spec.columns]
    lp, rp = f"{spec.left_name}_", f"{spec.right_name}_"

    def side(prefix: str, name: str, order: int) -> Column:
        return F.struct(*[F.col(prefix + k).alias(k) for k in spec.keys],
                        F.lit(name).alias("_source_table_"), F.col("mismatch").alias("mismatch"),
                        *[F.col(prefix + c).alias(c) for c in spec.columns],
                        F.lit(order).alias("_side_order_"))

    rows = pairs.select(F.inline(F.array(side(lp, spec.left_name, 0), side(rp, spec.right_name, 1))))
    if sort:
        # The trailing columns only spread a heavily repeated key over several
        # range partitions; the promised order is keys, then left before right.
        rows = rows.orderBy(*spec.keys, "_side_order_", *spec.columns)
    return rows.select(*spec.keys, "_source_table_", "mismatch", *spec.columns)


def _key_counts(frame: DataFrame, keys) -> DataFrame:
    return frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def pair_counts(left: DataFrame, right: DataFrame, spec: ReconSpec) -> DataFrame:
    """One row: left and right row counts, rows only on one side, pairs, matching pairs.

    Built from per-key and per-row-value counts joined on the key; never
    materialises the pairs themselves.
    """
    validate(left, right, spec)
    keys = list(spec.keys)
    kl = _key_counts(left, keys).withColumnRenamed("_n", "_nl")
    kr = _key_counts(right, keys).withColumnRenamed("_n", "_nr")
    both = reduce(lambda a, b: a & b, [kl[k] == kr[k] for k in keys])
    per_key = kl.join(kr, both, "full_outer").agg(
        F.sum("_nl").alias("left_rows"),
        F.sum("_nr").alias("right_rows"),
        F.sum(F.when(F.col("_nr").isNull(), F.col("_nl"))).alias("only_left"),
        F.sum(F.when(F.col("_nl").isNull(), F.col("_nr"))).alias("only_right"),
        F.sum(F.col("_nl") * F.col("_nr")).alias("pairs"),
    )
    # Matching pairs: equal keys and null-safe equal values with no NaN anywhere.
    cols = [*keys, *spec.columns]
    floats = [c for c in spec.columns if _is_float(left, c)]

    def clean_counts(frame: DataFrame, name: str) -> DataFrame:
        ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        for c in floats:
            ok = ok & ~F.coalesce(F.isnan(c), F.lit(False))
        return frame.where(ok).groupBy(*cols).agg(F.count(F.lit(1)).alias(name))

    vl = clean_counts(left, "_vl")
    vr = clean_counts(right, "_vr")
    same = reduce(lambda a, b: a & b,
                  [vl[k] == vr[k] for k in keys] + [vl[c].eqNullSafe(vr[c]) for c in spec.columns])
    matching = vl.join(vr, same, "inner").agg(F.sum(vl["_vl"] * vr["_vr"]).alias("matching"))
    # Both aggregates are single rows; a union and one more sum puts them side by side.
    names = ("left_rows", "right_rows", "only_left", "only_right", "pairs", "matching")
    both_rows = per_key.withColumn("matching", F.lit(None).cast("bigint")).unionByName(
        matching.select(*[F.lit(None).cast("bigint").alias(n) for n in names[:-1]], "matching"))
    return both_rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


SUMMARY_PARTICULARS = ("only_left", "only_right", "common", "matching", "mismatching")


def summary(left: DataFrame, right: DataFrame, spec: ReconSpec, bus_dt: str,
            queries: dict[str, str] | None = None, unit: str = "rows") -> DataFrame:
    """Five rows ``(_bus_dt_, particular, value, query)`` describing how the sides agree.

    ``unit="rows"`` counts matched pairs as two stacked rows each (common,
    matching and mismatching are doubled); ``unit="pairs"`` counts pairs.
    """
    if unit not in ("rows", "pairs"):
        raise ValueError("unit must be 'rows' or 'pairs'")
    mult = 2 if unit == "rows" else 1
    labels = {
        "only_left": f"Only in {spec.left_name} Table",
        "only_right": f"Only in {spec.right_name} Table",
        "common": "Common in both",
        "matching": "Matching in Common",
        "mismatching": "MisMatch in Common",
    }
    queries = queries or {}
    c = pair_counts(left, right, spec)
    values = {
        "only_left": F.col("only_left"),
        "only_right": F.col("only_right"),
        "common": F.col("pairs") * mult,
        "matching": F.col("matching") * mult,
        "mismatching": (F.col("pairs") - F.col("matching")) * mult,
    }
    rows = F.array(*[F.struct(F.lit(i).alias("_pos_"), F.lit(labels[p]).alias("particular"),
                              values[p].cast("bigint").alias("value"),
                              F.lit(queries.get(p)).cast("string").alias("query"))
                     for i, p in enumerate(SUMMARY_PARTICULARS)])
    return (c.select(F.inline(rows))
            .select(F.lit(bus_dt).alias("_bus_dt_"), "particular", "value", "query"))


def column_mismatch_counts(left: DataFrame, right: DataFrame, spec: ReconSpec) -> DataFrame:
    """Per compared column: pairs whose values differ there, and those with exactly one null.

    Each column's counts come from per-(key, value) counts: pairs that agree on a
    column are joined value groups, so the pairs themselves are never formed.
    """
    validate(left, right, spec)
    keys = list(spec.keys)
    notnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])

    def long_form(frame: DataFrame) -> DataFrame:
        # One row per (row, compared column): the value as exact text (-0.0 folded
        # into 0.0, as numeric equality does), whether it is null, whether NaN.
        cells = []
        for pos, c in enumerate(spec.columns, start=1):
            v = F.col(c)
            if _is_float(frame, c):
                is_nan = F.coalesce(F.isnan(v), F.lit(False))
                text = (v + F.lit(0.0)).cast("string")
            else:
                is_nan = F.lit(False)
                text = v.cast("string")
            cells.append(F.struct(F.lit(c).alias("column_name"), F.lit(pos).alias("position"),
                                  text.alias("v"), v.isNull().alias("is_null"), is_nan.alias("is_nan")))
        return frame.where(notnull).select(*keys, F.inline(F.array(*cells)))

    def grouped(frame: DataFrame, n: str) -> DataFrame:
        return (long_form(frame).groupBy(*keys, "column_name", "position", "v", "is_null", "is_nan")
                .agg(F.count(F.lit(1)).alias(n)))

    gl = grouped(left, "_nl")
    gr = grouped(right, "_nr")
    # Per key and column: total rows, null rows, and rows of each value.
    kl = gl.groupBy(*keys, "column_name", "position").agg(
        F.sum("_nl").alias("tl"), F.sum(F.when(F.col("is_null"), F.col("_nl")).otherwise(0)).alias("zl"))
    kr = gr.groupBy(*keys, "column_name", "position").agg(
        F.sum("_nr").alias("tr"), F.sum(F.when(F.col("is_null"), F.col("_nr")).otherwise(0)).alias("zr"))
    on_key = [*keys, "column_name", "position"]
    per_key = kl.join(kr, on_key, "inner").select(
        "column_name", "position",
        (F.col("tl") * F.col("tr")).alias("pairs"),
        (F.col("zl") * (F.col("tr") - F.col("zr")) + (F.col("tl") - F.col("zl")) * F.col("zr"))
        .alias("one_null"))
    el = gl.where(~F.col("is_nan"))
    er = gr.where(~F.col("is_nan"))
    cond = reduce(lambda a, b: a & b, [el[k] == er[k] for k in on_key] + [el["v"].eqNullSafe(er["v"])])
    equal = (el.join(er, cond, "inner")
             .select(el["column_name"], el["position"], (el["_nl"] * er["_nr"]).alias("equal")))
    totals = per_key.groupBy("column_name", "position").agg(
        F.sum("pairs").alias("pairs"), F.sum("one_null").alias("null_one_side"))
    equal_totals = equal.groupBy("column_name", "position").agg(F.sum("equal").alias("equal"))
    spark = left.sparkSession
    all_cols = spark.createDataFrame([(c, i) for i, c in enumerate(spec.columns, start=1)],
                                     "column_name string, position int")
    return (all_cols.join(totals, ["column_name", "position"], "left")
            .join(equal_totals, ["column_name", "position"], "left")
            .select("column_name", "position",
                    (F.coalesce(F.col("pairs"), F.lit(0)) - F.coalesce(F.col("equal"), F.lit(0)))
                    .cast("bigint").alias("pairs_differing"),
                    F.coalesce(F.col("null_one_side"), F.lit(0)).cast("bigint").alias("null_one_side")))


def key_fanout(left: DataFrame, right: DataFrame, spec: ReconSpec) -> DataFrame:
    """Keys repeated on either side, with their row counts and the pairs they produce.

    One row per non-null key held by more than one row on some side:
    ``left_rows``, ``right_rows`` (0 when absent) and ``pairs`` (their product),
    to size and explain a reconciliation before it runs.
    """
    validate(left, right, spec)
    keys = list(spec.keys)
    notnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    kl = _key_counts(left.where(notnull), keys).withColumnRenamed("_n", "left_rows")
    kr = _key_counts(right.where(notnull), keys).withColumnRenamed("_n", "right_rows")
    both = kl.join(kr, keys, "full_outer").select(
        *keys, F.coalesce("left_rows", F.lit(0)).alias("left_rows"),
        F.coalesce("right_rows", F.lit(0)).alias("right_rows"))
    return (both.where((F.col("left_rows") > 1) | (F.col("right_rows") > 1))
            .withColumn("pairs", F.col("left_rows") * F.col("right_rows")))
