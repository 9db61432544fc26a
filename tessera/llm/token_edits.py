"""Token counts that follow edits without encoding whole documents again.

Every document keeps a segment tree.  Its leaves are runs of whole pre-tokens (the units that the
tokenizer never merges across), each with its length and token count; every inner node holds the
sums of its two children, so the root has the document's count.  An edit is found by descending along
the lengths.  Only the leaves that it touches, and a neighbour when the edit reaches the characters
that keep two leaves apart, are encoded again, and the sums above them are updated.

Leaves are cut before a single space between two other characters, and where letters, digits and signs
meet: whatever else surrounds them, no pre-token crosses such a place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from tessera.llm.byte_tokens import Tokenizer, load

# An apostrophe stays with the letters behind it, as in "it's".
CUT = regex.compile(r"(?<=\S)(?= \S)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")
# Characters in a leaf at least, but for the last one.
LEAF_CHARS = 256


def leaves(text: str) -> list[str]:
    """Cut a text into runs of whole pre-tokens."""
    out, start = [], 0
    while cut := CUT.search(text, start + LEAF_CHARS):
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class TokenTree:
    """A segment tree over a text's leaves: node 1 is the root, node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.text, self.chars, self.tokens = text, chars, tokens
        self.encoded = 0

    @classmethod
    def build(cls, text: str, tokenizer: Tokenizer) -> TokenTree:
        parts = leaves(text)
        return cls.over(text, [len(p) for p in parts], [len(t) for t in tokenizer.encode(parts)])

    @classmethod
    def over(cls, text: str, chars: list[int], tokens: list[int]) -> TokenTree:
        width = 1 << (len(chars) - 1).bit_length()
        trees = []
        for values in (chars, tokens):
            tree = [0] * width + values + [0] * (width - len(values))
            for i in range(width - 1, 0, -1):
                tree[i] = tree[2 * i] + tree[2 * i + 1]
            trees.append(tree)
        return cls(text, *trees)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The node of the leaf that holds a position, and where the leaf starts; the last one for the text's end."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, node: int, chars: int, tokens: int) -> None:
        """Set a leaf and update the sums above it."""
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def replace(self, start: int, length: int, new: str, tokenizer: Tokenizer) -> None:
        """Replace ``length`` characters from ``start`` by ``new``; both are cut to the text's range."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # The characters around a cut keep it valid: an edit next to one opens both leaves.
        first, region = self.leaf_at(max(start - 2, 0))
        last, last_start = self.leaf_at(min(end + 1, len(self.text)))
        region_end = last_start + self.chars[last]
        changed = self.text[region:start] + new + self.text[end:region_end]
        self.text = self.text[:region] + changed + self.text[region_end:]
        parts = leaves(changed)
        counts = [len(t) for t in tokenizer.encode(parts)]
        self.encoded += len(changed)
        if len(parts) <= last - first + 1:
            for i in range(last - first + 1):
                self.put(first + i, *((len(parts[i]), counts[i]) if i < len(parts) else (0, 0)))
        else:
            width = len(self.chars) // 2
            before, after = slice(width, first), slice(last + 1, 2 * width)
            pairs = [(c, t) for c, t in zip(
                self.chars[before] + [len(p) for p in parts] + self.chars[after],
                self.tokens[before] + counts + self.tokens[after], strict=True) if c]
            grown = TokenTree.over(self.text, [c for c, _ in pairs], [t for _, t in pairs])
            self.chars, self.tokens = grown.chars, grown.tokens


TREE = "doc_id bigint, text string, chars array<int>, tokens array<int>"


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The segment tree of every document: ``doc_id, text, chars, tokens``; ``tokens[1]`` is its token count.

    A null text counts as empty.  ``ranks`` is the content of a tokenizer's rank file.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(ranks)
        for batch in batches:
            trees = [TokenTree.build(text, tokenizer) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array([getattr(t, side) for t in trees], pa.list_(pa.int32()))
                                   for side in ("chars", "tokens")]], names=["doc_id", "text", "chars", "tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(build, TREE)


RESULT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("chars", pa.list_(pa.int32())),
                    ("tokens", pa.list_(pa.int32())), ("tokens_before", pa.int64()), ("n_edits", pa.int64()),
                    ("encoded_chars", pa.int64())])


def apply_edits(trees: DataFrame, edits: DataFrame, ranks: bytes) -> DataFrame:
    """Trees after their documents' edits, with ``tokens_before``, ``n_edits`` and ``encoded_chars``.

    ``edits`` has ``doc_id``, ``edit_no``, ``start`` (from 0), ``length`` and ``replacement``.  They
    apply in order of ``edit_no``, each to the text that the one before left; a null start or length counts
    as 0, a null replacement deletes.  Edits of unknown documents are ignored; if rows repeat
    a ``doc_id``, its edits apply to the last of them by text.  Documents and edits meet in sorted
    order, so a document with very many edits needs no more memory than its text.
    """
    columns = "doc_id", "edit_no", "start", "length", "replacement", "text", "chars", "tokens"
    given = (edits.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col("edit_no").cast("bigint"), F.lit(0)).alias("edit_no"),
        F.coalesce(F.col("start").cast("bigint"), F.lit(0)).alias("start"),
        F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("length"),
        F.coalesce("replacement", F.lit("")).alias("replacement")))
    rows = trees.select("doc_id", "text", "chars", "tokens").unionByName(given, allowMissingColumns=True).select(*columns)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(ranks)
        doc_id, tree, before, count = None, None, 0, 0

        def finished(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(RESULT)
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, RESULT, strict=True)], schema=RESULT)

        def row() -> tuple:
            return doc_id, tree.text, tree.chars, tree.tokens, before, count, tree.encoded

        for batch in batches:
            done = []
            for row_id, _, start, length, replacement, text, chars, tokens in zip(
                    *[batch.column(c).to_pylist() for c in columns], strict=True):
                if replacement is not None:
                    if tree and row_id == doc_id:
                        tree.replace(start, length, replacement, tokenizer)
                        count += 1
                    continue
                done += [row()] if tree else []
                doc_id, count, tree = row_id, 0, TokenTree(text, chars, tokens)
                before = tree.tokens[1]
            yield finished(done)
        if tree:
            yield finished([row()])

    in_order = rows.repartition("doc_id").sortWithinPartitions("doc_id", F.col("replacement").isNotNull(), "edit_no",
                                                               "start", "length", "replacement", "text")
    return in_order.mapInArrow(follow, TREE + ", tokens_before bigint, n_edits bigint, encoded_chars bigint")
