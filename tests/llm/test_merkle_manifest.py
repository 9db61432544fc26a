"""Proofs against a plain recursive hash tree."""

import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tessera.llm import merkle_manifest as manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, found_text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def hash_tree(leaves):
    """The top digest, and per leaf the digests before and after it on every level."""
    steps = [[] for _ in leaves]
    spans = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for i, span in enumerate(spans):
            first = i // 8 * 8
            for leaf in span:
                steps[leaf].append((leaves[first:i], leaves[i + 1:first + 8]))
        spans = [sum(spans[i:i + 8], []) for i in range(0, len(spans), 8)]
        leaves = [sha(*leaves[i:i + 8]) for i in range(0, len(leaves), 8)]
    return leaves[0], steps


def brute(rows):
    by_lang = defaultdict(list)
    for r in rows:
        by_lang[r[2]].append((r[0] is not None, r[0] or 0, record(*r[:5]), record(*r[:4], r[5])))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: hash_tree([leaf[2] for leaf in sorted(by_lang[lang])]) for lang in langs}
    root, upper = hash_tree([trees[lang][0] for lang in langs])
    out = Counter()
    for lang, above in zip(langs, upper, strict=True):
        for (known, doc_id, leaf, found), steps in zip(sorted(by_lang[lang]), trees[lang][1], strict=True):
            folded, proof = found, ""
            for before, after in steps + above:
                folded, proof = sha(*before, folded, *after), proof + "".join(before + after)
            out[doc_id if known else None, leaf, trees[lang][0], root, sha(proof), folded, folded == root] += 1
    return out


def proofs(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"lo": F.lit("x"), "size": F.lit(None).cast("int"), "digest": F.lit(1)})
    return Counter(map(tuple, manifest.verify_documents(df).collect()))


def test_groups_of_many_sizes(spark):
    sizes = {"a": 1, "é": 2, "Z": 8, "zz": 9, "b": 65, None: 10, "": 3, "c": 1, "d": 1, "e": 130}
    rows = [(i * 7 % 131, "s", lang, i, f"text {i}", f"text {i}" if i % 3 else f"changed {i}")
            for lang, n in sizes.items() for i in range(n)]
    assert proofs(spark, rows) == brute(rows)


def test_nulls_repeated_rows_and_long_texts(spark):
    rows = [(1, None, "en", None, None, None), (1, None, "en", None, None, ""), (2, "", "en", 0, "", "")]
    rows += [(3, "s", "en", 5, "same", "same")] * 20 + [(None, "s", "en", 1, "ä" * 300_000, "ä" * 300_000), (None,) * 6]
    got = proofs(spark, rows)
    assert got == brute(rows)
    assert sum(n for r, n in got.items() if not r[-1]) == 1


def test_a_single_row_is_its_own_root(spark):
    leaf = record(1, "s", "en", 1, "x")
    assert proofs(spark, [(1, "s", "en", 1, "x", "x")]) == Counter({(1, leaf, leaf, leaf, sha(), leaf, True): 1})


def test_no_rows(spark):
    assert proofs(spark, []) == Counter()


def test_unchanged_rows_are_folded_too(spark, monkeypatch):
    """With a fold that goes wrong, no row may pass as verified."""
    monkeypatch.setattr(manifest, "fold", lambda start, path: F.concat(start, F.lit("?")))
    df = spark.createDataFrame([(i, "s", "en", 1, "x", "x") for i in range(20)], SCHEMA)
    assert [r["verified"] for r in manifest.verify_documents(df).collect()] == [False] * 20
