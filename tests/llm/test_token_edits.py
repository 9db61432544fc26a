"""Counts after edits equal those of encoding the whole edited text."""

import os
import random

import pytest

from tessera.llm import byte_tokens, token_edits as edits


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(os.environ["TOKENIZER_DIR"])


PARTS = ["word", " ", "  ", " the", "'s", "\n", "\n\n ", "1234", " 5", "é", " 日本", "...", " !?", "\t", "I'll ", "\x1c", "a"]


def test_any_edit_gives_the_count_of_the_whole_text(ranks, monkeypatch):
    tokenizer = byte_tokens.load(ranks)
    monkeypatch.setattr(edits, "LEAF_CHARS", 6)
    rnd = random.Random(2)
    for _ in range(150):
        text = "".join(rnd.choice(PARTS) for _ in range(rnd.randrange(60)))
        tree = edits.TokenTree.build(text, tokenizer)
        for _ in range(12):
            start, length = rnd.randrange(-3, len(text) + 4), rnd.randrange(-1, 12)
            new = "".join(rnd.choice(PARTS) for _ in range(rnd.choice([0, 1, 1, 2, 30])))
            tree.replace(start, length, new, tokenizer)
            a = min(max(start, 0), len(text))
            text = text[:a] + new + text[min(a + max(length, 0), len(text)):]
            assert tree.text == text
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(tokenizer.encode([text])[0]))


def test_only_the_edited_region_is_encoded(ranks):
    tokenizer = byte_tokens.load(ranks)
    tree = edits.TokenTree.build("some words " * 20_000, tokenizer)
    tree.replace(100_000, 5, "new", tokenizer)
    assert 0 < tree.encoded < 3 * edits.LEAF_CHARS


def test_long_text_without_spaces(ranks):
    tokenizer = byte_tokens.load(ranks)
    tree = edits.TokenTree.build("長い文、次の文。" * 300_000, tokenizer)
    before = tree.tokens[1]
    tree.replace(1_000_000, 3, "x9", tokenizer)
    assert 0 < tree.encoded < 3 * edits.LEAF_CHARS and abs(tree.tokens[1] - before) < 20


def test_edits_apply_in_order_and_odd_rows_have_results(spark, ranks):
    docs = spark.createDataFrame([(1, "one two three", 7), (2, None, 7), (3, "", 7), (None, "no id", 7)],
                                 "doc_id bigint, text string, start int")
    changes = spark.createDataFrame(
        [(1, 2, 0, 3, "1"), (1, 1, 4, 3, "second"), (3, 1, 5, 5, "grown"), (3, 1, 5, 5, "grown"), (9, 1, 0, 0, "x"),
         (None, 1, 0, 9, None), (2, None, None, None, None)],
        "doc_id bigint, edit_no int, start int, length int, replacement string")
    trees = edits.count_tokens(docs, ranks)
    got = {r["doc_id"]: r for r in edits.apply_edits(trees, changes, ranks).collect()}
    assert {i: (r["text"], r["n_edits"]) for i, r in got.items()} == {
        1: ("1 second three", 2), 2: ("", 1), 3: ("growngrown", 2), None: ("no id", 0)}
    tokenizer = byte_tokens.load(ranks)
    assert all(r["tokens"][1] == len(tokenizer.encode([r["text"]])[0]) for r in got.values())
    assert edits.apply_edits(trees.limit(0), changes, ranks).count() == 0
