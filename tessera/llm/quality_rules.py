"""Quality rules of documents as a ledger of failure bits.

Every rule is evaluated once per document over shared measurements.  The ledger
keeps the measurements and one bit per failed rule, so a policy (a named set of
rules) is a bit mask: applying another policy, or asking what a rule rejects on
its own, needs no second look at the texts.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# Rule name to its failing condition, in bit order; append new rules at the end
# so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "upper_case": "2 * n_upper > word_chars",
}

# Policies by version.  A document is kept when it fails none of the policy's rules.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "symbols", "repeated_lines"],
    "v2": list(RULES),
}


def measure(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and the measurements that the rules read, all ``bigint``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_upper``
    (upper-case ASCII letters), ``n_lines`` (lines with a word), ``n_dup_lines``
    (those equal to an earlier one) and ``n_repeat_words`` (words inside eight-word
    windows that occur more than once in the text).  A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = docs.select(
        "doc_id", text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    hashed = cut.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]", ""))).alias("n_upper"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"))
    # A window is known by the hash of its words' hashes; the last seven starts have no full window.
    windows = hashed.withColumn(
        "windows",
        F.slice(F.transform("word_hashes", lambda h, i: F.xxhash64(
            h, *[F.get("word_hashes", i + k) for k in range(1, WINDOW)])),
            1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)))).drop("word_hashes")
    # Only texts that repeat a window need its positions: sorted, equal windows are neighbours.
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = windows.withColumn("placed", F.when(repeated, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))))
    starts = placed.withColumn("starts", F.array_sort(F.transform(
        F.filter("placed", lambda x, i: F.get("placed", i + 1)["hash"].eqNullSafe(x["hash"])
                 | F.get("placed", i - 1)["hash"].eqNullSafe(x["hash"])),
        lambda x: x["start"])))
    names = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words"]
    return (starts.withColumn("n_repeat_words", F.coalesce(covered(F.col("starts"), WINDOW), F.lit(0)))
            .select("doc_id", *[F.col(c).cast("bigint").alias(c) for c in names]))


def covered(starts: Column, width: int) -> Column:
    """How many positions the windows of ``width`` positions at ascending ``starts`` cover together."""
    reach = F.zip_with(starts, F.slice(starts, 2, 1 << 30),
                       lambda a, b: F.least(F.lit(width), F.coalesce(b - a, F.lit(width))))
    return F.aggregate(reach, F.lit(0), lambda total, x: total + x)


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failures``: bit ``i`` is set when rule ``i`` fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
            for i, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures)


def mask(rules: list[str]) -> int:
    """The bit mask of a set of rule names."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


def fails(rules: list[str]) -> Column:
    """Whether a ledger row fails any of ``rules``."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) != 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first reduced to a count per bit pattern, at most ``2 ** rules`` rows.
    """
    rules = POLICIES[policy]
    patterns = (entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(rules))).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    table = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("bigint").alias("bit")) for r in rules])
    return (patterns.select("bits", "n", F.inline(table))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this")))


def document_rule_ledger(spark: SparkSession, root: str, policy: str = "v2") -> DataFrame:
    """Every document's measurements, whether it fails the base policy, and whether ``policy`` keeps it."""
    entries = ledger(read_table(spark, root, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(POLICIES["base"]).alias("base_failed"),
        (~(fails(POLICIES["base"]) | fails(POLICIES[policy]))).alias("kept"),
        "n_upper", "n_lines", "failures")
