"""Quality ranking: planted labels are recovered on documents that were never learnt."""

import random
import zlib

from pyspark.sql import functions as F

from tessera.llm import quality_ranking as ranking


def invented(n, seed=1):
    """Invented prose, and junk in which words carry symbols, shout or repeat."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rnd.choice("abcdefgilmnorst") for _ in range(rnd.randrange(2, 9))) for _ in range(rnd.randrange(5, 200))]
        bad = rnd.random() < 0.2
        if bad:
            words = rnd.choice([[w + "###" for w in words], [w.upper() + "!!" for w in words], words[:1] * 60])
        rows.append((i, " ".join(words).capitalize() + ".", 0 if bad else 1))
    return rows


def test_held_out_labels_are_recovered(spark):
    rows = invented(900)
    df = spark.createDataFrame(rows, "doc_id bigint, text string, quality int").cache()
    learnt = ranking.fit(df.select("doc_id", "text"), df.select("doc_id", "quality"))
    scored = df.select("doc_id", "quality", learnt.score(F.col("text")).alias("score"),
                       ranking.held_out(F.col("doc_id")).alias("held_out")).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in scored)
    unseen = [r for r in scored if r["held_out"]]
    right = sum((r["score"] >= 0.3) == bool(r["quality"]) for r in unseen)
    assert len(unseen) > 120 and right >= 0.97 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_labels_of_one_kind_or_none_keep_everything(spark):
    df = spark.createDataFrame([(1, "a text", 1), (2, None, 1), (None, "", None), (2, "", 7)],
                               "doc_id bigint, text string, quality int")
    labels = df.select("doc_id", "quality")
    kept = ranking.keep_good(df, labels)
    assert kept.columns == df.columns and kept.count() == 4
    assert ranking.keep_good(df.limit(0), labels.limit(0)).count() == 0


def test_odd_texts_have_scores(spark):
    learnt = ranking.Ranking(dict.fromkeys(ranking.text_features(F.col("text")), 3.0), 1.0)
    df = spark.createDataFrame([(None,), ("",), (" \n ",), ("x" * 200_000,), ("a b " * 50_000,)], "text string")
    assert all(0 <= r["score"] <= 1 for r in df.select(learnt.score(F.col("text")).alias("score")).collect())


def test_stored_documents_are_all_scored(spark, tiny):
    out = ranking.document_quality(spark, tiny)
    assert out.columns == ["doc_id", "held_out", "score", "predicted"]
    assert out.where("score IS NULL").count() == 0
    assert out.count() == spark.read.parquet(f"{tiny}/documents.parquet").count()
