"""Targets against repeated resharing, length fits against every subset, and whole mixes."""

import itertools
import random

import numpy as np

from pyspark.sql import functions as F

from tessera.llm import source_mix as mix


def reshared(sizes, weights=(5, 2, 1), total=1.5, repeats=2):
    """Share by weight, cut at the limit, and share the excess again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, still = {}, set(order)
    left = total * sum(sizes.values())
    while still:
        rate = left / sum(weight[s] for s in still)
        above = {s for s in still if rate * weight[s] > repeats * sizes[s]}
        if not above:
            return target | {s: rate * weight[s] for s in still}
        for s in above:
            target[s] = repeats * sizes[s]
            left -= target[s]
        still -= above
    return target


def test_targets_equal_repeated_resharing(spark):
    rnd = random.Random(3)
    for n in (1, 2, 5, 12):
        sizes = {f"s{i}": rnd.choice([0, 7, 100, 5_000, 90_000]) for i in range(n)} | {None: 40}
        df = spark.createDataFrame([(s, v) for s, v in sizes.items()], "source string, size bigint")
        got = {r["source"]: r["target"] for r in mix.source_targets(df).collect()}
        want = reshared(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 * (1 + want[s]) for s in want)


def test_length_fit_is_as_close_as_the_best_subset():
    rnd = random.Random(4)
    for _ in range(60):
        lengths = np.array(sorted(rnd.sample(range(1, 30), 4)))
        counts = np.array([rnd.randrange(0, 4) for _ in lengths])
        gap = rnd.randrange(0, 80)
        taken = mix.knapsack(lengths, counts, gap)
        best = max(s for pick in itertools.product(*[range(c + 1) for c in counts])
                   if (s := int(np.dot(pick, lengths))) <= gap)
        assert int(np.dot(taken, lengths)) == best and (taken <= counts).all() and (taken >= 0).all()


def test_whole_mix(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice(["a", "a", "a", "b", "c", None]), " ".join(["w"] * rnd.choice([0, 3, 3, 50, rnd.randrange(400)])))
            for i in range(600)] + [(600, "d", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    sizes = mix.word_sizes(df).cache()

    def run(frame):
        return {r["doc_id"]: r for r in mix.mix_sources(frame, mix.source_targets(frame)).collect()}

    got = run(sizes)
    assert len(got) == 601
    by_source = {}
    for r in got.values():
        assert 0 <= r["copies"] <= 2
        taken = by_source.setdefault(r["source"], [0, r["target"]])
        taken[0] += r["copies"] * r["size"]
    assert all(abs(t - goal) <= 1 + 0.005 * goal for t, goal in by_source.values()), by_source
    assert got == run(sizes.repartition(7).orderBy(F.rand(1)))


def test_repeating_keeps_columns_and_odd_rows(spark):
    rows = [(1, "x y", "a", 5), (1, "x y", "a", 5), (None, None, None, None), (2, "", "b", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    out = mix.repeat_documents(df)
    assert out.columns == df.columns
    assert out.where("doc_id = 1").count() in (2, 4)
    assert mix.repeat_documents(df.limit(0)).count() == 0


def test_budget_of_very_long_documents_is_met_without_a_table_of_their_length():
    lengths, counts = np.array([3, 7, 1_000_000, 50_000_000]), np.array([200_000, 5, 200, 3])
    for share in (0.1, 0.5, 0.99):
        budget = int(np.dot(lengths, counts) * share)
        taken = mix.fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and 0 <= budget - np.dot(lengths, taken) <= 1_000_000
