"""Sampled subword segmentations with a SentencePiece vocabulary, and lossless decoding.

The lattice of a text holds every way to cut it into pieces of the vocabulary.
Forward filtering sums the weights of all ways to reach each position; backward
sampling then draws one way from the end, each step in proportion to those sums, so a
segmentation comes out with exactly its share of the total weight.  The random numbers
are hashes of a seed, the row's key and the place in the text: a row is cut the same
way on every run and every machine, and another seed (an epoch, say) cuts it anew.

Pieces hold spaces only at their front, so the lattice falls apart into one small lattice
per word.  The lattices of all different words in a group of texts are filtered together,
one position at a time, and drawing is done for all words of the group at once.
Characters outside the vocabulary become byte pieces, so decoding gives back the exact text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
WORDS = re.compile(r" *[^ ]+| +")
# Longer words, as in languages without spaces, are cut where no piece can lie across, at the latest after so many characters.
LONGEST_WORD = 1_000
# The vocabulary's scores are merge ranks, not probabilities.  Zipf's law turns a rank
# into a weight; the exponent sharpens the choice towards few, frequent pieces.
SHARPNESS = 2.0
RANK_OFFSET = 10.0
# Texts are sampled in groups of about this many characters.  A group's lattices take about 200 bytes for each.
GROUP_CHARS = 100_000
HASH_BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 22


class Vocabulary:
    """Pieces of a model file's content: ids and log weights by text, and the bytes of every id."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        self.weights: dict[str, tuple[int, float]] = {}
        self.bytes = np.zeros(256, np.int32)
        self.text = [b""] * pieces.get_piece_size()
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value], self.text[i] = i, bytes([value])
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                piece = piece.replace(SPACE_MARK, " ")
                if " " in piece.lstrip(" "):
                    raise ValueError(f"piece {i} holds a space after other characters")
                self.text[i] = piece.encode()
                self.weights[piece] = i, -SHARPNESS * math.log(RANK_OFFSET - pieces.get_score(i))
        if not self.bytes.all():
            raise ValueError("the vocabulary has no piece for some bytes")
        self.longest = max(map(len, self.weights))
        # Neighbouring characters that some piece holds together.
        self.joined = {piece[i:i + 2] for piece in self.weights for i in range(len(piece) - 1)}
        self.byte_weight = min(w for _, w in self.weights.values()) - 1.0
        # Pieces by the hash of their text, and a bit table that rules out most other strings.
        hashes = np.array([text_hash(piece) for piece in self.weights], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for i, _ in self.weights.values()], np.int64)[order]
        self.log_weights = np.zeros(len(self.text))
        self.log_weights[self.ids] = np.array([w for _, w in self.weights.values()])[order]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``hashes`` has the hash of a piece, and the ids of those pieces."""
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[maybe]
        return maybe[hit], self.ids[at[hit]]

    def decode(self, ids: list[int]) -> str:
        """The exact text that was encoded; the first character is the space put before every text."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def text_hash(text: str) -> int:
    """Polynomial hash of a text's code points modulo ``2 ** 64``."""
    value = 0
    for c in text:
        value = (value * HASH_BASE + ord(c) + 1) % (1 << 64)
    return value


@lru_cache(maxsize=2)
def load(model: bytes) -> Vocabulary:
    """The vocabulary of a model file's content, built once per process."""
    return Vocabulary(model)


class Lattices:
    """The filtered lattices of many different words.

    A node is a position in a word; nodes are numbered by position first, so those of one position
    lie together.  The pieces that end in node ``n`` are sorted by ``n`` plus the share of the node's
    weight up to and including the piece: a search for ``n + u`` with uniform ``u`` draws a piece.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # With longer words first, the words that reach a position are the first ones.
        order = np.argsort(-sizes, kind="stable")
        longest = int(sizes.max(initial=0))
        reaching = np.searchsorted(-sizes[order], -np.arange(longest + 1), "right")
        first = np.concatenate([[0], np.cumsum(reaching)])
        place = np.repeat(np.arange(longest + 1), reaching)
        word = np.arange(len(place)) - first[place]
        self.end = np.empty(len(words), np.int64)
        self.end[order] = first[sizes[order]] + np.arange(len(words))
        self.words = len(words)

        codes = np.frombuffer("".join([words[i] for i in order]).encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = np.cumsum(sizes[order]) - sizes[order]
        inner = slice(len(words), None)
        code = np.zeros(len(place), np.int64)
        code[inner] = codes[begin[word[inner]] + place[inner] - 1]
        ids = self.pieces_by_end(vocabulary, code, place, word, first, reaching)
        node, back = np.nonzero(ids)
        self.ids = ids[node, back].astype(np.int64) - (ids[node, back] > 0)
        self.start = first[place[node] - back - 1] + word[node]
        self.share = self.filter_forward(node, self.weigh(vocabulary), first)

    @staticmethod
    def pieces_by_end(vocabulary, code, place, word, first, reaching) -> np.ndarray:
        """Per node and length (from 1) the piece that ends there, plus one; 0 for none.

        A character that is no piece is spelt in bytes later; here it is ``-1`` less its code point.
        """
        base = np.uint64(HASH_BASE)
        prefix = np.zeros(len(place), np.uint64)
        for p in range(1, len(reaching)):
            before = prefix[first[p - 1]:first[p - 1] + reaching[p]]
            prefix[first[p]:first[p + 1]] = before * base + code[first[p]:first[p + 1]].astype(np.uint64) + np.uint64(1)
        ids = np.zeros((len(place), vocabulary.longest), np.int32)
        power = np.ones(1, np.uint64)
        for size in range(1, min(vocabulary.longest, len(reaching) - 1) + 1):
            power = power * base
            ends = slice(first[size], None)
            starts = first[place[ends] - size] + word[ends]
            at, found = vocabulary.find(prefix[ends] - prefix[starts] * power)
            ids[first[size] + at, size - 1] = found + 1
        single = ids[first[1]:, 0]
        single[single == 0] = -1 - code[first[1]:][single == 0]
        return ids

    def weigh(self, vocabulary: Vocabulary) -> np.ndarray:
        """Log weight of each piece in the lattices; a spelt character weighs as its UTF-8 bytes."""
        point = -1 - self.ids
        size = 1 + (point >= 0x80).astype(np.int64) + (point >= 0x800) + (point >= 0x10000)
        return np.where(self.ids < 0, size * vocabulary.byte_weight, vocabulary.log_weights[np.maximum(self.ids, 0)])

    def filter_forward(self, node: np.ndarray, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Sum the weights of all ways to each node, position by position; return the cumulative shares."""
        reach = np.zeros(first[-1])
        share = np.empty(len(node))
        bounds = np.searchsorted(node, first)
        for a, b in zip(bounds[1:-1].tolist(), bounds[2:].tolist(), strict=True):
            at = node[a:b]
            heads = np.flatnonzero(np.diff(at, prepend=-1))
            group = at - at[0]
            score = reach[self.start[a:b]] + weight[a:b]
            top = np.maximum.reduceat(score, heads)
            running = np.cumsum(np.exp(score - top[group]))
            tails = np.append(heads[1:], b - a) - 1
            before = np.concatenate([[0.0], running[tails[:-1]]])
            total = running[tails] - before
            reach[at[heads]] = top + np.log(total)
            part = np.minimum((running - before[group]) / total[group], 1.0)
            part[tails] = 1.0
            share[a:b] = at + part
        return share

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample each of ``words`` (numbers) backwards with its own random key: all ids in order, and each word's end."""
        node, open_ = self.end[words], np.arange(len(words))
        steps, drawn = np.zeros(len(words), np.int64), []
        while len(open_):
            uniform = (mix(keys[open_] + np.uint64(len(drawn))) >> np.uint64(11)) * 2.0 ** -53
            edge = np.searchsorted(self.share, node + uniform, "right")
            drawn.append((open_, self.ids[edge]))
            steps[open_] += 1
            more = self.start[edge] >= self.words
            open_, node = open_[more], self.start[edge][more]
        ends = np.cumsum(steps)
        pieces = np.zeros(int(steps.sum()), np.int64)
        for step, (word, piece) in enumerate(drawn):
            pieces[ends[word] - 1 - step] = piece
        return pieces, ends


def spell(pieces: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace the characters that are no pieces by the ids of their bytes."""
    unknown = np.flatnonzero(pieces < 0)
    if not len(unknown):
        return pieces, ends
    spelt = [chr(-1 - p).encode("utf-8", "surrogatepass") for p in pieces[unknown].tolist()]
    sizes = np.ones(len(pieces), np.int64)
    sizes[unknown] = [len(s) for s in spelt]
    out = np.repeat(pieces, sizes)
    out[out < 0] = vocabulary.bytes[np.frombuffer(b"".join(spelt), np.uint8)]
    return out, np.concatenate([[0], np.cumsum(sizes)])[ends]


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers (the SplitMix64 step)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def cut_words(text: str, vocabulary: Vocabulary) -> list[str]:
    """The parts of a text whose lattices are independent."""
    words = WORDS.findall(" " + text)
    if max(map(len, words)) <= LONGEST_WORD:
        return words
    parts = []
    for word in words:
        start = 0
        while len(word) - start > LONGEST_WORD:
            latest = start + LONGEST_WORD
            end = next((i for i in range(latest, latest - LONGEST_WORD // 2, -1) if word[i - 1:i + 1] not in vocabulary.joined), latest)
            parts.append(word[start:end])
            start = end
        parts.append(word[start:])
    return parts


def sample_texts(vocabulary: Vocabulary, texts: list[str | None], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids end."""
    words = [cut_words(text, vocabulary) if text else [] for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    last = np.cumsum(counts)
    place = np.arange(int(last[-1])) - np.repeat(last - counts, counts)
    keys = mix(np.repeat(keys, counts) + mix(place.astype(np.uint64)))
    flat = [word for text in words for word in text]
    # A very long text is sampled part by part, so the lattices in memory stay small.
    part = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat))) // (2 * GROUP_CHARS)
    bounds = np.searchsorted(part, np.arange(int(part[-1]) + 2)) if len(flat) else [0, 0]
    pieces, ends = [], [np.zeros(1, np.int64)]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        number: dict[str, int] = {}
        numbers = np.array([number.setdefault(word, len(number)) for word in flat[a:b]], np.int64)
        drawn, drawn_ends = spell(*Lattices(list(number), vocabulary).draw(numbers, keys[a:b]), vocabulary)
        pieces.append(drawn)
        ends.append(drawn_ends + ends[-1][-1])
    return np.concatenate(pieces), np.concatenate(ends)[last]


def groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold about ``GROUP_CHARS`` characters, or one longer text."""
    first = held = 0
    for i, size in enumerate(pa.compute.utf8_length(texts).to_pylist()):
        if held and held + (size or 0) > GROUP_CHARS:
            yield first, i
            first, held = i, 0
        held += size or 0
    yield first, len(texts)


def encode_batches(batches: Iterator[pa.RecordBatch], model: bytes, key: str, name: str) -> Iterator[pa.RecordBatch]:
    """Batches of ``key, text, name`` from batches that have the rows' ``_key`` besides key and text."""
    vocabulary = load(model)
    last, copies = None, 0
    for whole in batches:
        keys = whole.column("_key").to_numpy().view(np.uint64).copy()
        for i, value in enumerate(keys.tolist()):
            copies, last = copies + 1 if value == last else 0, value
            if copies:
                keys[i] = text_hash(f"{value} {copies}")
        for first, end in groups(whole.column("text")) if len(whole) else ():
            batch = whole.slice(first, end - first)
            texts = batch.column("text")
            ids, ends = sample_texts(vocabulary, texts.to_pylist(), keys[first:end])
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]).astype(np.int32), mask=None),
                pa.array(ids.astype(np.int32)))
            lists = pa.compute.if_else(texts.is_valid(), lists, pa.scalar(None, lists.type))
            yield pa.RecordBatch.from_arrays([batch.column(key), texts, lists], names=[key, "text", name])


def decode_batches(batches: Iterator[pa.RecordBatch], model: bytes, pieces: str, name: str) -> Iterator[pa.RecordBatch]:
    """The batches with the text of their piece ids in the new last column ``name``."""
    vocabulary = load(model)
    for batch in batches:
        texts = [vocabulary.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
                 for ids in batch.column(pieces)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                         names=[*batch.schema.names, name])


def with_keys(docs: DataFrame, key: str, seed: int) -> DataFrame:
    return docs.select(key, "text", F.xxhash64(key, F.lit(seed)).alias("_key"))


def encode(docs: DataFrame, model: bytes, key: str = "doc_id", seed: int = 0, name: str = "pieces") -> DataFrame:
    """``key``, ``text`` and the sampled piece ids ``name`` of every row of ``docs``.

    The same key, text and seed always give the same ids; only copies of a row right behind each other are cut
    in different ways, so that a repeated document teaches more.  A null text gives null, an
    empty one an empty list.  ``model`` is the content of a SentencePiece model file.
    """
    return with_keys(docs, key, seed).mapInArrow(
        lambda batches: encode_batches(batches, model, key, name),
        f"`{key}` {docs.schema[key].dataType.simpleString()}, text string, `{name}` array<int>")


def decode(encoded: DataFrame, model: bytes, pieces: str = "pieces", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its piece ids in the new last column ``name``; null for null."""
    fields = [f for f in encoded.schema.fields if f.name != name]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{name}` string"
    return encoded.select(*[f"`{f.name}`" for f in fields]).mapInArrow(
        lambda batches: decode_batches(batches, model, pieces, name), schema)


def read_model(folder: str | None = None) -> bytes:
    """The vocabulary's model file from ``folder`` (default: the environment's ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def sample_documents(docs: DataFrame, tokenizer_dir: str | None = None, seed: int = 0) -> DataFrame:
    """Sampled pieces of every document: ``doc_id, pieces, n_pieces, restored``.

    ``restored`` says whether decoding the pieces gives back the text (null without a text).
    """
    model = read_model(tokenizer_dir)

    # As two steps of Spark, encoding and decoding would hold two Python processes per task, each with the vocabulary.
    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decode_batches(encode_batches(batches, model, "doc_id", "pieces"), model, "pieces", "decoded"):
            restored = pa.compute.equal(batch.column("decoded"), batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("pieces"), restored],
                                             names=["doc_id", "pieces", "restored"])

    both = with_keys(docs, "doc_id", seed).mapInArrow(
        encode_and_decode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<int>, restored boolean")
    return both.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "restored")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """One sampled segmentation of every stored document."""
    return sample_documents(read_table(spark, root, "documents"))
