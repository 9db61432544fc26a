"""Document quality learnt from preferences between pairs of documents.

The Bradley-Terry model gives every document a worth such that a document is preferred to
another with probability ``1 / (1 + exp(worth of the other - own worth))``.  Worth is a
weighted sum of text features, so the weights come from a logistic regression without
intercept on the feature differences of pairs in which one document is labelled good and the other bad.

Worth has no natural zero.  The cut between keeping and rejecting is a quantile of the worth of
the labelled documents: the one that separates good from bad labels best.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

# Labelled documents used for fitting at most, chosen by a hash of their ids.
MAX_LABELLED = 20_000
# Good documents compared with each bad one.
PAIRS_PER_BAD = 8
QUANTILES = 400
# How much worse than the best quantile a lower one may separate the labels.
TOLERANCE = 0.01
# Score of a document whose worth lies on the cut.
CUT_SCORE = 0.3


def text_features(text: Column) -> dict[str, Column]:
    """Features of a text that do not grow with its length; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")

    def share(characters: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, characters, "")) / chars

    return {
        "length": F.log1p(F.size(words)),
        "word_length": F.log1p(chars / F.greatest(F.size(words), F.lit(1))),
        "symbols": F.sqrt(share(r"[^\p{L}\p{N}\s.,;:'\"()?-]")),
        "upper_case": F.sqrt(share(r"\p{Lu}")),
        "digits": F.sqrt(share(r"\p{N}")),
        "stops": F.sqrt(share(r"[.,;:?]")),
        # 1 when no word repeats, and about constant for prose of any length.
        "variety": F.log1p(F.size(F.array_distinct(words))) / F.log1p(F.greatest(F.size(words), F.lit(1))),
        "new_lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
    }


@dataclass(frozen=True)
class Ranking:
    """Feature weights and the worth at the cut."""

    weights: dict[str, float]
    cut: float

    def worth(self, text: Column) -> Column:
        total = F.lit(0.0)
        for name, feature in text_features(text).items():
            total = total + feature * F.lit(self.weights[name])
        return total

    def score(self, text: Column) -> Column:
        """Between 0 and 1, higher for better texts, ``CUT_SCORE`` on the cut."""
        odds = CUT_SCORE / (1 - CUT_SCORE)
        return 1 / (1 + F.exp(F.greatest(F.lit(-700.0), self.cut - self.worth(text))) / odds)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the id as text, whose labels are never learnt."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn a ranking from ``labels`` (``doc_id``, ``quality`` 1 or 0) of ``docs`` that are not held out.

    With good or bad labels only, there is nothing to compare: every document scores above the cut.
    """
    checkpoint_root(docs.sparkSession)
    usable = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "quality").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    names = list(text_features(F.col("text")))
    labelled = (docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")
                .select("quality", F.xxhash64("doc_id", "text").alias("order"),
                        F.array(*text_features(F.col("text")).values()).alias("x")).checkpoint(eager=True))

    # Every bad document meets good ones at places drawn by hash; the sample's size bounds the window.
    good = labelled.where("quality = 1").select(
        F.col("x").alias("good"), (F.row_number().over(Window.orderBy("order")) - 1).cast("bigint").alias("place"))
    n_good = good.count()
    bad = labelled.where("quality = 0").select(
        F.col("x").alias("bad"), "order", F.explode(F.sequence(F.lit(1), F.lit(PAIRS_PER_BAD))).alias("draw"))
    if not n_good or not bad.limit(1).count():
        return Ranking(dict.fromkeys(names, 0.0), -1.0)
    met = bad.withColumn("place", F.pmod(F.xxhash64("order", "draw"), F.lit(n_good))).join(good, "place")
    # Half of the pairs are turned round, so that both outcomes occur.
    sign = F.when(F.col("draw") % 2 == 0, 1.0).otherwise(-1.0)
    pairs = met.select(
        (F.col("draw") % 2 == 0).cast("double").alias("label"),
        array_to_vector(F.zip_with("good", "bad", lambda a, b: (a - b) * sign)).alias("features")).cache()
    model = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50).fit(pairs)
    pairs.unpersist()
    weights = model.coefficients.toArray().tolist()

    worth = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights)), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    ranked = labelled.select("quality", worth.alias("worth"))
    return Ranking(dict(zip(names, weights, strict=True)), separating_quantile(ranked))


def separating_quantile(ranked: DataFrame) -> float:
    """The lowest quantile of ``worth`` that tells the two labels apart almost as well as the best one.

    A quantile is as good as the share of good documents at or above it less that of bad ones.
    """
    steps = [i / QUANTILES for i in range(QUANTILES + 1)]
    cuts = ranked.select(F.percentile("worth", F.array(*map(F.lit, steps))).alias("at")).first()["at"]
    passed = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("worth")))
    counts = {(r["passed"], r["quality"]): r["n"] for r in
              ranked.groupBy(passed.alias("passed"), "quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    above, gains = {0: 0, 1: 0}, []
    totals = {q: sum(n for (_, quality), n in counts.items() if quality == q) for q in above}
    for i in range(len(cuts), 0, -1):
        for q in above:
            above[q] += counts.get((i, q), 0)
        gains.append((above[1] / totals[1] - above[0] / totals[0], cuts[i - 1]))
    return min(cut for gain, cut in gains if gain >= max(gains)[0] - TOLERANCE)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` whose score reaches the cut, columns unchanged."""
    ranking = fit(docs, labels)
    return docs.where(ranking.score(F.col("text")) >= CUT_SCORE)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether it reaches the cut."""
    docs = read_table(spark, root, "documents")
    ranking = fit(docs, read_table(spark, root, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        ranking.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")))
