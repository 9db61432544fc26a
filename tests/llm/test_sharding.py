"""Shuffled shards: even counts, gapless slots, the same place on every run."""

import zlib

from pyspark.sql import functions as F

from tessera.llm import sharding


def place(df):
    return {r["doc_id"]: (r["shard"], r["slot"]) for r in df.collect()}


def numbered(spark, n, parts=3):
    return spark.range(0, n, 1, parts).withColumnRenamed("id", "doc_id")


def test_permutation_is_one_to_one_for_many_sizes(spark):
    for n in (1, 2, 3, 5, 17, 100, 1_000):
        rows = sharding.permute(spark.range(n), "id", n, 7).collect()
        assert sorted(r["permuted"] for r in rows) == list(range(n))
    moved = [r for r in rows if r["id"] != r["permuted"]]
    assert len(moved) > 900


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    rows = place(sharding.shuffle_into_shards(numbered(spark, 1_003), ["doc_id"], 24, 5)).values()
    by_shard = {}
    for shard, slot in rows:
        by_shard.setdefault(shard, []).append(slot)
    assert sorted(by_shard) == list(range(24))
    assert {len(s) for s in by_shard.values()} == {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_places_depend_on_rows_and_seed_only(spark):
    first = place(sharding.shuffle_into_shards(numbered(spark, 500, 2), ["doc_id"], 7, 5))
    again = place(sharding.shuffle_into_shards(numbered(spark, 500, 9).orderBy(F.rand(3)), ["doc_id"], 7, 5))
    other = place(sharding.shuffle_into_shards(numbered(spark, 500, 2), ["doc_id"], 7, 6))
    assert first == again != other


def test_null_repeated_and_clashing_columns(spark):
    df = spark.createDataFrame([(None, "x", 9), (None, "x", 9), (1, "", 9), (1, None, 9)],
                               "doc_id bigint, text string, shard int")
    out = sharding.shuffle_into_shards(df, ["doc_id"], 3, 1)
    assert out.columns == ["doc_id", "text", "shard", "slot"]
    assert sorted((r["shard"], r["slot"]) for r in out.collect()) == [(0, 0), (0, 1), (1, 0), (2, 0)]
    assert sharding.shuffle_into_shards(df.limit(0), ["doc_id"], 3, 1).count() == 0


def test_sizes_and_checksums(spark, tiny):
    df = spark.createDataFrame([(1, "naïve"), (2, None)], "doc_id bigint, text string")
    got = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.document_sizes(df).collect()}
    assert got == {1: (14, zlib.crc32("naïve".encode())), 2: (8, 0)}
    stored = sharding.document_shards(spark, tiny)
    assert stored.count() == spark.read.parquet(f"{tiny}/documents.parquet").count()
