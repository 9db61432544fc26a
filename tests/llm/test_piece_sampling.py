"""Sampled segmentations: exact shares, the same ids on every run, exact round trips."""

import itertools
import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import piece_sampling as sampling


@pytest.fixture(scope="module")
def model():
    return sampling.read_model(os.environ["TOKENIZER_DIR"])


def test_drawn_shares_equal_the_weights_of_all_segmentations(model):
    vocabulary = sampling.Vocabulary(model)
    word = " there"
    want = {}
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
        parts = [word[a:b] for a, b in itertools.pairwise(at)]
        if all(p in vocabulary.weights for p in parts):
            want[tuple(vocabulary.weights[p][0] for p in parts)] = math.exp(sum(vocabulary.weights[p][1] for p in parts))
    total = sum(want.values())
    n = 60_000
    ids, ends = sampling.Lattices(["x", word, " longer"], vocabulary).draw(np.ones(n, np.int64), sampling.mix(np.arange(n, dtype=np.uint64)))
    got = Counter(tuple(part.tolist()) for part in np.split(ids, ends[:-1]))
    assert got.keys() <= want.keys() and len(want) > 5
    for way, weight in want.items():
        share = weight / total
        assert abs(got[way] / n - share) < 5 * math.sqrt(share * (1 - share) / n) + 1e-4


TEXTS = [None, "", " ", "  two  spaces  ", "plain words", "new\nline\t\r\n", "▁ literal mark ▁▁", "日本語 и 😀 é",
         "<s></s><unk><0x0A>", "x" * 30_000, "word " * 5_000, "\x00\x01", "plain words"]


def test_round_trip_and_repeatable_rows(spark, model):
    df = spark.createDataFrame([(i % 12, t, "c") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pieces string")
    first = sampling.encode(df, model)
    rows = [(r["doc_id"], r["text"], r["decoded"]) for r in sampling.decode(first, model).collect()]
    assert sorted(t or "" for _, t, _ in rows) == sorted(t or "" for t in TEXTS)
    assert all(text == back for _, text, back in rows)

    def ids(frame):
        return {(r["doc_id"], r["text"]): r["pieces"] for r in frame.collect()}

    assert ids(first) == ids(sampling.encode(df.repartition(5).orderBy(F.rand(2)), model))
    assert ids(first) != ids(sampling.encode(df, model, seed=1))
    assert sampling.sample_documents(df.limit(0)).count() == 0


def test_documents_are_cut_and_restored_in_one_python_step(spark, model, capsys):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    got = sampling.sample_documents(df)
    got.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    want = {r["doc_id"]: (r["pieces"], None if r["text"] is None else r["decoded"] == r["text"])
            for r in sampling.decode(sampling.encode(df, model), model).collect()}
    assert {r["doc_id"]: (r["pieces"], r["restored"]) for r in got.collect()} == want


def test_rows_do_not_depend_on_their_neighbours(model):
    vocabulary = sampling.Vocabulary(model)
    texts = ["some words here", None, "and others there", "some more words", ""] * 20
    keys = sampling.mix(np.arange(len(texts), dtype=np.uint64))
    whole = sampling.sample_texts(vocabulary, texts, keys)[0]
    parts = [sampling.sample_texts(vocabulary, texts[i:i + 1], keys[i:i + 1])[0] for i in range(len(texts))]
    assert np.concatenate(parts).tolist() == whole.tolist()


def test_stored_documents_are_restored(spark, tiny):
    got = sampling.document_pieces(spark, tiny)
    assert got.where("NOT restored OR n_pieces = 0").count() == 0
    assert got.count() == spark.read.parquet(f"{tiny}/documents.parquet").count()


@pytest.mark.parametrize("unit", ["長い文を区切らずに書く。", "aB3x/", "a", " "])
def test_very_long_texts_without_spaces(model, unit):
    vocabulary = sampling.load(model)
    text = unit * (2_000_000 // len(unit))
    ids, ends = sampling.sample_texts(vocabulary, [text, "short", None], np.arange(3, dtype=np.uint64))
    assert vocabulary.decode(ids[:ends[0]].tolist()) == text
    assert vocabulary.decode(ids[ends[0]:ends[1]].tolist()) == "short" and ends[1] == ends[2]


def test_cuts_of_long_words_keep_the_pieces_whole_where_they_can(model, monkeypatch):
    monkeypatch.setattr(sampling, "LONGEST_WORD", 8)
    vocabulary = sampling.load(model)
    text = "thereж" * 50
    parts = sampling.cut_words(text, vocabulary)
    assert "".join(parts) == " " + text and max(map(len, parts)) <= 8
    assert all(a[-1] + b[0] not in vocabulary.joined for a, b in itertools.pairwise(parts))


def test_copies_in_a_row_are_cut_differently(spark, model):
    df = spark.createDataFrame([(1, "some longer words to be cut in many ways " * 9)] * 3, "doc_id bigint, text string").coalesce(1)
    cuts = [[tuple(r["pieces"]) for r in sampling.encode(df, model).collect()] for _ in range(2)]
    assert cuts[0] == cuts[1] and len(set(cuts[0])) == 3


def test_sampling_many_different_words_takes_little_memory(model):
    """Made-up texts without repeated words, so that every word needs a lattice of its own."""
    vocabulary = sampling.load(model)
    texts = [" ".join(f"{sampling.text_hash(f'{i} {j}'):x}" for j in range(100)) for i in range(400)]
    tracemalloc.start()
    try:
        for first, end in sampling.groups(pa.array(texts)):
            sampling.sample_texts(vocabulary, texts[first:end], np.arange(first, end, dtype=np.uint64))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50_000_000
