"""Order-book quotes: depth picks, nested quote lists, previews, parsing and null semantics."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.text import Pattern, regex_cascade
from tessera.functions.values import null_out_range as mask_range, three_valued
from tessera.operators.ranking import first_rows, nest_sorted, value_at_depth
from tessera.operators.udf import expand_rows, map_batches
from tessera.sources.tables import read_table

GROUP = ["orderuuid", "ordervid", "side"]
QUOTE = ["ap", "bp", "as", "bs"]
DEPTH = 10


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_quotes")


def quote_at_depth(spark: SparkSession, root: str, depth: int = DEPTH) -> DataFrame:
    """Per order version and side, the distinct quote at ``depth``, or the worst when fewer.

    Side exactly '1' (bids) ranks by bid descending then ask ascending; any other
    side by ask ascending then bid descending; then ask size and bid size
    ascending; nulls last in every key.
    """
    q = _quotes(spark, root).select(*GROUP, *QUOTE).distinct()
    bid = F.coalesce(F.col("side") == "1", F.lit(False))
    ap, bp = F.col("ap").cast("bigint"), F.col("bp").cast("bigint")
    order = [F.when(bid, -bp).otherwise(ap).asc_nulls_last(),
             F.when(bid, ap).otherwise(-bp).asc_nulls_last(),
             F.col("as").asc_nulls_last(), F.col("bs").asc_nulls_last()]
    return value_at_depth(q, GROUP, order, depth, QUOTE)


def quote_nest_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Per order version and side, its distinct quotes as one ascending list."""
    return nest_sorted(_quotes(spark, root), GROUP, QUOTE, "mkt_data", distinct=True)


def quote_preview(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` quotes in review order: keys ascending, best bid first."""
    order = [F.col("orderuuid").asc(), F.col("ordervid").asc(), F.col("side").asc(), F.col("bp").desc(),
             F.col("ap").asc(), F.col("as").asc(), F.col("bs").asc(), F.col("instrument").asc()]
    return first_rows(_quotes(spark, root), n, order)


# Whole-text patterns for instrument descriptions, tried in this order.
INSTRUMENT_PATTERNS = [
    Pattern("two_leg", r"([\w:]*) (\w*) (\w*) ([\w-]*) (\d+[DMY]+) ([\w-]*) (\d+[DMY]+) (.*)",
            ("kind", "first", "second", "leg1_index", "leg1_tenor", "leg2_index", "leg2_tenor", "rest")),
    Pattern("one_leg", r"([\w:]*) (\w*) (\w*) ([\w-]*) (\d+[DMY]+) (.*)",
            ("kind", "first", "second", "leg1_index", "leg1_tenor", "rest")),
    Pattern("sum", r"(\d\d)\+(\d\d)", ("a", "b")),
]


def instrument_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct instrument description split into named fields by the first matching pattern."""
    inst = _quotes(spark, root).select("instrument").where(F.col("instrument").isNotNull()).distinct()
    name, f = regex_cascade(F.col("instrument"), INSTRUMENT_PATTERNS)
    total = F.when(name == "sum", F.try_add(f["a"].try_cast("int"), f["b"].try_cast("int"))).otherwise(0)
    keep = ("kind", "first", "second", "leg1_index", "leg1_tenor", "leg2_index", "leg2_tenor", "rest")
    return inst.select("instrument", name.alias("pattern"), *[f[k].alias(k) for k in keep],
                       total.cast("int").alias("total"))


def instrument_legs(pattern: str | None, *legs: str) -> set[tuple[str, str]]:
    """The distinct (index, tenor) legs of a parsed instrument: two, one or none."""
    count = {"two_leg": 2, "one_leg": 1}.get(pattern, 0)
    return {legs[2 * i:2 * i + 2] for i in range(count)}


def instrument_leg_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per floating index and tenor: the instruments, order versions and quotes with such a leg.

    An instrument counts once for a leg that it has twice.
    """
    parsed = instrument_parse(spark, root)
    legs = expand_rows(parsed, instrument_legs, ["pattern", "leg1_index", "leg1_tenor", "leg2_index", "leg2_tenor"],
                       "leg_index string, leg_tenor string").select("instrument", "leg_index", "leg_tenor")
    # Quotes repeat their description, so they are counted per order version first.
    quoted = _quotes(spark, root).groupBy("instrument", "orderuuid", "ordervid").agg(F.count(F.lit(1)).alias("n"))
    by_order = quoted.join(legs, "instrument").groupBy("leg_index", "leg_tenor", "orderuuid", "ordervid").agg(F.sum("n").alias("n"))
    orders = by_order.groupBy("leg_index", "leg_tenor").agg(F.count(F.lit(1)).alias("order_versions"), F.sum("n").alias("quotes"))
    instruments = legs.groupBy("leg_index", "leg_tenor").agg(F.count(F.lit(1)).alias("instruments"))
    return instruments.join(orders, ["leg_index", "leg_tenor"]).select(
        "leg_index", "leg_tenor", "instruments", "order_versions", "quotes")


def quote_size_total(spark: SparkSession, root: str) -> DataFrame:
    """Ask plus bid size as a 32-bit integer; null on overflow or a null size."""
    return _quotes(spark, root).select(*GROUP, "as", "bs", F.try_add(F.col("as"), F.col("bs")).alias("total_size"))


def null_out_range(spark: SparkSession, root: str, lo: int = 40, hi: int = 60) -> DataFrame:
    """Ask prices inside ``[lo, hi]`` blanked out, others kept."""
    return _quotes(spark, root).select(*GROUP, "ap", mask_range(F.col("ap"), lo, hi).alias("ap_masked"))


def three_valued_compare(spark: SparkSession, root: str) -> DataFrame:
    """``ap = bp``, ``true AND ap = bp`` and ``true OR ap = bp`` for every quote."""
    logic = three_valued(F.col("ap"), F.col("bp"))
    return _quotes(spark, root).select(*GROUP, "ap", "bp", *[c.alias(k) for k, c in logic.items()])


def null_aware_filters(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept by four price filters, tagged with the filter, in one pass over the quotes.

    ``eq`` and ``ne`` drop rows with a null operand, comparing with a null literal
    keeps nothing, and ``ap_is_null`` finds the nulls.
    """
    ap, bp = F.col("ap"), F.col("bp")
    tags = F.array(F.when(ap == bp, F.lit("eq")), F.when(ap != bp, F.lit("ne")),
                   F.when(ap == F.lit(None).cast("int"), F.lit("eq_null")),
                   F.when(ap.isNull(), F.lit("ap_is_null")))
    q = _quotes(spark, root).select(*GROUP, "ap", "bp", F.array_compact(tags).alias("_tags_"))
    return q.select(F.explode("_tags_").alias("filter"), *GROUP, "ap", "bp")


def spread_and_mid(batch: pd.DataFrame) -> pd.DataFrame:
    """Example caller function: quoted spread and mid price per quote."""
    ap = batch["ap"].astype("Float64")
    bp = batch["bp"].astype("Float64")
    return pd.DataFrame({"orderuuid": batch["orderuuid"], "ordervid": batch["ordervid"],
                         "side": batch["side"], "spread": ap - bp, "mid": (ap + bp) / 2.0})


def quote_map_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Quoted spread and mid price computed by a caller's pandas function over Arrow batches."""
    q = _quotes(spark, root).select(*GROUP, "ap", "bp")
    return map_batches(q, spread_and_mid,
                      "orderuuid string, ordervid string, side string, spread double, mid double")


QUOTE_AT_DEPTH_SQL = """
WITH q AS (SELECT DISTINCT orderuuid, ordervid, side, ap, bp, "as", bs FROM book_quotes),
r AS (SELECT *, row_number() OVER (PARTITION BY orderuuid, ordervid, side ORDER BY
        CASE WHEN side = '1' THEN -CAST(bp AS BIGINT) ELSE ap END ASC NULLS LAST,
        CASE WHEN side = '1' THEN ap ELSE -CAST(bp AS BIGINT) END ASC NULLS LAST,
        "as" ASC NULLS LAST, bs ASC NULLS LAST) AS rn FROM q)
SELECT orderuuid, ordervid, side, ap, bp, "as", bs FROM r
QUALIFY rn = least(10, max(rn) OVER (PARTITION BY orderuuid, ordervid, side))
"""

QUOTE_NEST_BY_ORDER_SQL = """
SELECT orderuuid, ordervid, side,
       array_agg({'ap': ap, 'bp': bp, 'as': "as", 'bs': bs}
                 ORDER BY ap NULLS FIRST, bp NULLS FIRST, "as" NULLS FIRST, bs NULLS FIRST) AS mkt_data
FROM (SELECT DISTINCT orderuuid, ordervid, side, ap, bp, "as", bs FROM book_quotes)
GROUP BY orderuuid, ordervid, side
"""

QUOTE_PREVIEW_SQL = """
SELECT * FROM book_quotes
ORDER BY orderuuid NULLS FIRST, ordervid NULLS FIRST, side NULLS FIRST, bp DESC NULLS LAST,
         ap NULLS FIRST, "as" NULLS FIRST, bs NULLS FIRST, instrument NULLS FIRST
LIMIT 100
"""

_TWO = r"^([\w:]*) (\w*) (\w*) ([\w-]*) (\d+[DMY]+) ([\w-]*) (\d+[DMY]+) (.*)$"
_ONE = r"^([\w:]*) (\w*) (\w*) ([\w-]*) (\d+[DMY]+) (.*)$"
_SUM = r"^(\d\d)\+(\d\d)$"

INSTRUMENT_PARSE_SQL = f"""
WITH i AS (SELECT DISTINCT instrument FROM book_quotes WHERE instrument IS NOT NULL),
m AS (SELECT instrument,
        CASE WHEN regexp_matches(instrument, '{_TWO}') THEN 'two_leg'
             WHEN regexp_matches(instrument, '{_ONE}') THEN 'one_leg'
             WHEN regexp_matches(instrument, '{_SUM}') THEN 'sum' END AS pattern
      FROM i)
SELECT instrument, pattern,
  CASE pattern WHEN 'two_leg' THEN regexp_extract(instrument, '{_TWO}', 1)
               WHEN 'one_leg' THEN regexp_extract(instrument, '{_ONE}', 1) END AS kind,
  CASE pattern WHEN 'two_leg' THEN regexp_extract(instrument, '{_TWO}', 2)
               WHEN 'one_leg' THEN regexp_extract(instrument, '{_ONE}', 2) END AS first,
  CASE pattern WHEN 'two_leg' THEN regexp_extract(instrument, '{_TWO}', 3)
               WHEN 'one_leg' THEN regexp_extract(instrument, '{_ONE}', 3) END AS second,
  CASE pattern WHEN 'two_leg' THEN regexp_extract(instrument, '{_TWO}', 4)
               WHEN 'one_leg' THEN regexp_extract(instrument, '{_ONE}', 4) END AS leg1_index,
  CASE pattern WHEN 'two_leg' THEN regexp_extract(instrument, '{_TWO}', 5)
               WHEN 'one_leg' THEN regexp_extract(instrument, '{_ONE}', 5) END AS leg1_tenor,
  CASE pattern WHEN 'two_leg' THEN regexp_extract(instrument, '{_TWO}', 6) END AS leg2_index,
  CASE pattern WHEN 'two_leg' THEN regexp_extract(instrument, '{_TWO}', 7) END AS leg2_tenor,
  CASE pattern WHEN 'two_leg' THEN regexp_extract(instrument, '{_TWO}', 8)
               WHEN 'one_leg' THEN regexp_extract(instrument, '{_ONE}', 6) END AS rest,
  CASE pattern WHEN 'sum' THEN CAST(regexp_extract(instrument, '{_SUM}', 1) AS INT)
                             + CAST(regexp_extract(instrument, '{_SUM}', 2) AS INT) ELSE 0 END AS total
FROM m
"""

QUOTE_SIZE_TOTAL_SQL = """
SELECT orderuuid, ordervid, side, "as", bs,
  CASE WHEN CAST("as" AS BIGINT) + bs BETWEEN -2147483648 AND 2147483647
       THEN CAST(CAST("as" AS BIGINT) + bs AS INTEGER) END AS total_size
FROM book_quotes
"""

NULL_OUT_RANGE_SQL = """
SELECT orderuuid, ordervid, side, ap, CASE WHEN ap BETWEEN 40 AND 60 THEN NULL ELSE ap END AS ap_masked
FROM book_quotes
"""

THREE_VALUED_COMPARE_SQL = """
SELECT orderuuid, ordervid, side, ap, bp, ap = bp AS eq, (true AND ap = bp) AS and_eq, (true OR ap = bp) AS or_eq
FROM book_quotes
"""

NULL_AWARE_FILTERS_SQL = """
SELECT 'eq' AS filter, orderuuid, ordervid, side, ap, bp FROM book_quotes WHERE ap = bp
UNION ALL SELECT 'ne', orderuuid, ordervid, side, ap, bp FROM book_quotes WHERE ap <> bp
UNION ALL SELECT 'eq_null', orderuuid, ordervid, side, ap, bp FROM book_quotes WHERE ap = NULL
UNION ALL SELECT 'ap_is_null', orderuuid, ordervid, side, ap, bp FROM book_quotes WHERE ap IS NULL
"""

INSTRUMENT_LEG_USAGE_SQL = f"""
WITH l AS (SELECT instrument, leg1_index AS leg_index, leg1_tenor AS leg_tenor FROM ({INSTRUMENT_PARSE_SQL})
           WHERE pattern IN ('one_leg', 'two_leg')
           UNION SELECT instrument, leg2_index, leg2_tenor FROM ({INSTRUMENT_PARSE_SQL}) WHERE pattern = 'two_leg')
SELECT leg_index, leg_tenor, count(DISTINCT instrument) AS instruments, count(DISTINCT (orderuuid, ordervid)) AS order_versions,
       count(*) AS quotes
FROM book_quotes JOIN l USING (instrument) GROUP BY ALL
"""
