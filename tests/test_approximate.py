"""Queries without exact SQL, checked against brute force within their stated tolerance."""

import numpy as np

from tessera.plans import fleet, quotes

from .conftest import duck_rows, rows_of

TAGS = "list_filter(string_split(text, ' '), lambda w: starts_with(w, '#'))"


def test_fleet_distinct_keys_within_five_percent(spark, tiny):
    _, exact = duck_rows(tiny, """SELECT 'Legacy', count(*), (SELECT count(*) FROM (SELECT DISTINCT name, year
        FROM fleet_legacy)) FROM fleet_legacy UNION ALL SELECT 'Data_Mart', count(*), (SELECT count(*) FROM
        (SELECT DISTINCT name, year FROM fleet_mart)) FROM fleet_mart""")
    exact = {s: (r, k) for s, r, k in exact}
    for row in fleet.fleet_distinct_keys_approx(spark, tiny).collect():
        rows, keys = exact[row.source]
        assert row.rows == rows and abs(row.approx_keys - keys) <= 0.05 * keys


def test_quote_batches_match_brute_force(spark, tiny):
    got = rows_of(quotes.quote_map_partitions(spark, tiny))
    want = []
    for r in spark.read.parquet(f"{tiny}/book_quotes.parquet").collect():
        both = r.ap is not None and r.bp is not None
        want.append((r.orderuuid, r.ordervid, r.side, float(r.ap - r.bp) if both else None,
                     (r.ap + r.bp) / 2.0 if both else None))
    assert got == rows_of(spark.createDataFrame(want, "a string, b string, c string, d double, e double"))
