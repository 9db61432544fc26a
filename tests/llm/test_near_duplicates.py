"""The similarity join against all pairs compared in plain Python."""

import random
import re

import numpy as np
import pytest

from tessera.llm import near_duplicates as near


def plain_set(text, words):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    width = min(words, len(found))
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()


def by_hand(rows, words, percent):
    sets = [(i, plain_set(t, words)) for i, t in rows]
    smallest = {i: i for i, _ in rows}

    def find(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                smallest[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def varied_texts(seed):
    """Invented texts: bases of many lengths, chains of small edits to them, and a passage all share."""
    rnd = random.Random(seed)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for length in [1, 2, 3, 4, 9, 10, 11, 12, 20, 21, 40, 80, 200, 500]:
        for _ in range(3):
            words = [rnd.choice("abcdefghij") + str(rnd.randrange(50)) for _ in range(length)]
            texts.append(" ".join(words))
            for _ in range(6):
                for _ in range(max(1, length // 60)):
                    words[rnd.randrange(len(words))] = f"new{rnd.randrange(1000)}"
                texts.append("\n".join(words) if rnd.random() < 0.2 else " ".join(words))
                if rnd.random() < 0.3:
                    texts.append(" ".join(words[:-1]) or "x")
            texts.append(" ".join(words[:length // 2] + passage))
    return texts


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50)])
def test_components_equal_all_pairs(spark, words, percent):
    texts = varied_texts(words) + [None, "", " \n ", "Same TEXT here", "same text\there", "É a b", "é a b"]
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near.link_documents(df, words, percent).collect()}
    want = by_hand(rows, words, percent)
    assert got == want
    assert 20 < len({c for _, c in want.values()}) < len(rows) - 20


def test_large_blocks_are_cut_into_chunks(spark, monkeypatch):
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(90):
        words = list(base)
        words[rnd.randrange(120)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 3_000)
    got = near.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == by_hand(rows, 3, 90)


def test_labels_join_sets_reached_through_others():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 500, 5, 10, 505, 900)]
    assert near.linked_labels(sets, 90).tolist() == [0, 1, 0, 0, 1, 5]


def test_missing_and_repeated_ids_and_extra_columns(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(None, long, 1), (3, long, 2), (3, "other words here", 3), (2, long, 4), (5, None, 5)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    got = sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"]) for r in near.link_documents(df, 3, 90).collect())
    assert got == [(-1, 48, None), (2, 48, 2), (3, 1, 3), (3, 48, 2), (5, 0, 5)]
    assert near.link_documents(df.limit(0), 3, 90).count() == 0


def test_rows_with_repeated_or_missing_ids_are_kept_by_their_own_texts(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(2, a), (3, a), (3, "unlike all others"), (4, b), (4, b), (4, b + " end"), (None, c), (None, c), (None, a),
            (5, None), (None, None), (None, None)]
    kept = near.keep_one_per_component(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = sorted((r["doc_id"] or 0, (r["text"] or "")[:2]) for r in kept)
    assert texts == [(0, ""), (0, ""), (0, "c0"), (2, "a0"), (3, "un"), (4, "b0"), (5, "")]


def test_one_document_of_each_component_stays(spark):
    long = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(7, long, "a"), (4, long + " end", "b"), (9, "else", "c"), (8, None, None)],
                               "doc_id bigint, text string, source string")
    kept = near.keep_one_per_component(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 8, 9]


def test_parts_travel_in_eight_bytes_each(spark):
    texts = varied_texts(7)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    none = np.empty(0, np.uint64)
    packed = near.set_parts(df.coalesce(1), 5, 80, none, buckets=3).collect()
    sets = {near.shingle_set(t, 5, near.WordHashes()).tobytes() for t in texts}
    parts = sum(len(near.part_keys(np.frombuffer(s, np.uint64), 80, none)) for s in sets)
    assert sum(len(r["packed"]) for r in packed) == 8 * parts
    assert {r["bucket"] for r in packed} == {0, 1, 2}


def test_sets_whose_tags_agree_by_chance_stay_apart_or_linked_as_they_are(spark, monkeypatch):
    monkeypatch.setattr(near, "TAG_BITS", 7)
    rows = list(enumerate(varied_texts(8)))
    got = near.link_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == by_hand(rows, 3, 90)
