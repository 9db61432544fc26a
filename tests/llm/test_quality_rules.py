"""Rule measurements against a plain-Python reading, and policies over the failure bits."""

import re
from collections import Counter

from tessera.llm import quality_rules as rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def measured(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
            for r in rules.measure(df).collect()}


def test_measurements_equal_a_plain_reading(spark):
    run = "a b c d e f g h "
    texts = [None, "", " \n\t ", "one", run, run + run, run + "x " + run, run * 5, "w " * 9, "w " * 3_000,
             "a b c d \x1c e", "é😀 ### <|x|>\n\n#\n#\n # ", "a b\r\na b\r\na b", run + "y " + run[4:] + "z " + run,
             " ".join(str(i % 977) for i in range(20_000))]
    got = measured(spark, texts)
    assert [got[i] for i in range(len(texts))] == [by_hand(t) for t in texts]


def test_measurements_of_stored_texts(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    got = measured(spark, [r["text"] for r in docs])
    assert [got[i] for i in range(len(docs))] == [by_hand(r["text"]) for r in docs]


def test_policies_and_ablation_read_the_bits(spark):
    # Invented texts: clean prose, too short, and prose in which every word carries symbols.
    clean = " ".join(f"word{i}" for i in range(40))
    noisy = " ".join(f"word{i}###" for i in range(40))
    df = spark.createDataFrame([(1, clean), (2, "too short"), (3, noisy), (4, "### ##")], "doc_id int, text string")
    entries = rules.ledger(df).cache()
    kept = {p: {r["doc_id"] for r in entries.where(~rules.fails(rules.POLICIES[p])).collect()} for p in rules.POLICIES}
    assert kept == {"base": {1, 3}, "v1": {1}, "v2": {1}}
    counts = {r["rule"]: (r["failed"], r["only_this"]) for r in rules.ablation(entries, "v1").collect()}
    assert counts == {"few_words": (2, 1), "repeated_words": (0, 0), "symbols": (2, 1), "repeated_lines": (0, 0)}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id int, text string")
    assert rules.ledger(df).count() == 0
