"""Exact similarity join of documents on their sets of word n-grams (shingles).

Two documents link when the Jaccard similarity of their sets reaches a given
percentage; documents linked directly or through others form one component.

The join is a sparse matrix product: rows are distinct shingle sets, columns are
shingles, and the product of the matrix with its transpose counts the shingles
that two sets share.  A pair stays when its count reaches the bound that the two
set sizes give.  The matrix is cut into blocks so that no product spans the corpus:

1. Documents with equal sets become one row, however many there are.
2. Linked sets of sizes ``a`` and ``b`` differ in at most
   ``(100 - p) / (100 + p) * (a + b)`` shingles.  Shingles are dealt by hash into
   more parts than that, so linked sets agree in several whole parts.  Rows
   that share a part, directly or through others, form a block; a pair in
   different blocks cannot link.
3. Each block is multiplied in one task.  A block above ``BLOCK_SHINGLES`` is cut
   into chunks, and every pair of chunks is multiplied in a task of its own.

Only connected labels leave a task, never all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.operators.graph import component_roots
from tessera.session import checkpoint_root, job_dir
from tessera.sources.tables import read_table

# Shingles multiplied in one task: about 60 bytes of memory each at the peak.
BLOCK_SHINGLES = 1_000_000
# Shingles whose parts are matched in one task.  Parts have 32 bits inside a bucket, so larger buckets
# bring together more sets by chance.
BUCKET_SHINGLES = 500_000
# The bits of a set key that travel with its parts.
TAG_BITS = 0xFFFFFFFF
# Up to so many compared rows are sent to all tasks, which spares the texts of all others a shuffle.
BROADCAST_ROWS = 2_000_000
# Word hashes kept in a task (about 150 bytes each), and documents whose shingles it holds at once.
MAX_CACHED_WORDS = 100_000
DOCS_AT_ONCE = 1_000
# Documents in which frequent shingles are looked for, in how many of them a shingle counts as
# frequent, and the longest list of such shingles (8 bytes each in every task).
SAMPLE_DOCS = 10_000
SAMPLE_REPEATS = 3
MAX_FREQUENT = 500_000


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit integers (the SplitMix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


class WordHashes(dict):
    """64-bit hash of each word, computed once for the words seen first, among which are the frequent ones."""

    def __missing__(self, word: bytes) -> int:
        value = digest(word)
        if len(self) < MAX_CACHED_WORDS:
            self[word] = value
        return value


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of ``DOCS_AT_ONCE`` documents."""
    for batch in batches:
        for first in range(0, len(batch), DOCS_AT_ONCE):
            yield batch.slice(first, DOCS_AT_ONCE)


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``words`` words.

    A-Z are lower-cased; words are runs of characters other than ASCII white
    space.  A text with fewer words is one shingle; without words the set is empty.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(codes))
    total = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        total = scramble(total + codes[i:len(codes) - width + 1 + i] + np.uint64(width))
    return np.unique(total)


@cache
def size_classes(percent: int, upto: int) -> list[int]:
    """First set sizes of the size classes up to a size: linked sets lie in one class or in neighbours."""
    starts = [1]
    while starts[-1] <= upto:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


@cache
def class_parts(percent: int, cls: int, first: int) -> tuple[np.ndarray, np.ndarray, int]:
    """How class ``cls``, starting at size ``first``, deals shingles: cuts, part salts, spare parts.

    The parts serve pairs whose smaller set is in the class below, at most
    ``first - 1`` shingles.  Spare parts make at least ``spare + 1`` parts agree.
    """
    small = first - 1
    differ = (100 - percent) * (small + small * 100 // percent) // (100 + percent)
    spare = -(-differ // 6)
    parts = differ + 1 + spare
    cuts = np.array([i * (1 << 64) // parts for i in range(1, parts)], np.uint64)
    salts = scramble(np.arange(parts, dtype=np.uint64) + np.uint64((cls + 1) << 32))
    return cuts, salts, spare


def part_keys(grams: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Keys of the parts of a sorted shingle set; linked sets have one in common.

    Parts without a shingle outside ``frequent`` (sorted) say little, since unlike documents share
    them with a common passage.  They are left out unless there are more of them than spare parts, in which
    case the agreeing parts could all be such ones.
    """
    rare = np.ones(len(grams), bool)
    if len(frequent):
        rare = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] != grams
    rare_before = np.concatenate([[0], np.cumsum(rare)])
    starts = size_classes(percent, 1 << len(grams).bit_length())
    own = int(np.searchsorted(starts, len(grams), "right")) - 1
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(grams), dtype=np.uint64)])
    keys = []
    for cls in (own, own + 1):
        cuts, salts, spare = class_parts(percent, cls, starts[cls])
        bounds = np.concatenate([[0], np.searchsorted(grams, cuts), [len(grams)]])
        telling = np.diff(rare_before[bounds]) > 0
        key = scramble(running[bounds[1:]] - running[bounds[:-1]] + salts)
        keys.append(key[telling] if len(telling) - np.count_nonzero(telling) <= spare else key)
    return np.concatenate(keys)


def shingle_counts(docs: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``set_key``, which is equal for equal sets."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced(batches):
            sets = (shingle_set(text.as_py(), words, hashes) for text in batch.column("text"))
            rows = np.array([(len(grams), digest(grams.tobytes())) for grams in sets], np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(side.view(np.int64)) for side in np.ascontiguousarray(rows.T)]],
                names=["doc_id", "n_shingles", "set_key"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        compute, "doc_id bigint, n_shingles bigint, set_key bigint")


def frequent_shingles(docs: DataFrame, n_docs: int, words: int) -> np.ndarray:
    """Sorted shingles that occur in several documents of a sample of about ``SAMPLE_DOCS``.

    They only decide which parts are worth a comparison; any list keeps the join exact.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced(batches):
            sets = [shingle_set(text.as_py(), words, hashes) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))],
                                             names=["shingle"])

    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(-(-n_docs // SAMPLE_DOCS) or 1)) == 0)
    counted = sample.distinct().mapInArrow(compute, "shingle bigint").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    often = counted.where(F.col("n") >= SAMPLE_REPEATS).orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle")
    return np.sort(often.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def set_tag(set_key: Column) -> Column:
    """The low bits of a set key.  Sets that share a tag by chance are compared once more, which changes no result."""
    return set_key.bitwiseAND(F.lit(TAG_BITS))


def set_parts(docs: DataFrame, words: int, percent: int, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Rows ``(bucket, packed)`` with the parts of every different set; a task gives those of equal texts once.

    Nearly all parts occur once in the corpus, so they travel packed, eight bytes each: 32 bits of the part's key
    and the 32 bits of its set's tag.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in sliced(batches):
            keys, parts = [], [np.empty(0, np.uint64)]
            for text in batch.column("text"):
                grams = shingle_set(text.as_py(), words, hashes)
                key = digest(grams.tobytes())
                if len(grams) and key not in seen:
                    seen.add(key)
                    keys.append(key)
                    parts.append(part_keys(grams, percent, frequent))
            tags = np.repeat(np.array(keys, np.uint64) & np.uint64(TAG_BITS), [len(p) for p in parts[1:]])
            flat = np.concatenate(parts)
            bucket = ((flat & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            packed = ((flat & np.uint64(0xFFFFFFFF00000000)) | tags)[order]
            filled, starts = np.unique(bucket[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array([p.tobytes() for p in np.split(packed, starts[1:])][:len(filled)], pa.binary())],
                names=["bucket", "packed"])

    return docs.where("doc_id IS NOT NULL").select("text").mapInArrow(compute, "bucket int, packed binary")


def part_links(parts: DataFrame) -> DataFrame:
    """Links ``(hi, lo)`` between the tags of sets that share a part: each to the part's smallest tag."""

    def match(bucket: pd.DataFrame) -> pd.DataFrame:
        pairs = np.frombuffer(b"".join(bucket["packed"]), np.uint64).copy()
        pairs.sort()
        part, tag = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        smallest = np.repeat(tag[starts], np.diff(np.append(starts, len(part))))
        links = np.unique((tag << np.uint64(32) | smallest)[tag > smallest])
        return pd.DataFrame({"hi": (links >> np.uint64(32)).astype(np.int64),
                             "lo": (links & np.uint64(0xFFFFFFFF)).astype(np.int64)})

    return parts.groupBy("bucket").applyInPandas(match, "hi bigint, lo bigint")


def linked_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set in its component, from rows of the sparse product.

    A row of the product is computed only against sets not yet reached, which is
    all that components need; a group of near copies is reached by its first row.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets)
    order = np.argsort(flat)
    new = np.concatenate([[True], np.diff(flat[order]) != 0])
    column = np.empty(len(flat), np.int32)
    column[order] = np.cumsum(new, dtype=np.int32) - 1
    del flat, order, new
    count = np.bincount(column)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    shared = count[column] > 1
    column, owner = column[shared], owner[shared]
    row_ends = np.searchsorted(owner, np.arange(len(sets) + 1))
    label = np.full(len(sets), -1)

    def by_column() -> tuple[np.ndarray, np.ndarray]:
        open_ = label[owner] < 0
        order = np.argsort(column[open_], kind="stable")
        return owner[open_][order], np.concatenate([[0], np.cumsum(np.bincount(column[open_], minlength=len(count)))])

    members, ends = by_column()
    left = reached = len(sets)
    for first in range(len(sets)):
        if label[first] >= 0:
            continue
        label[first], queue, left = first, [first], left - 1
        while queue and left:
            if left < reached // 2:
                (members, ends), reached = by_column(), left
            row = queue.pop()
            cols = column[row_ends[row]:row_ends[row + 1]]
            lengths = ends[cols + 1] - ends[cols]
            if not (total := int(lengths.sum())):
                continue
            at = np.arange(total) + np.repeat(ends[cols] - np.cumsum(lengths) + lengths, lengths)
            overlap = np.bincount(members[at], minlength=len(sets))
            near = np.flatnonzero((overlap * (100 + percent) >= percent * (sizes + sizes[row])) & (label < 0))
            label[near] = first
            left -= len(near)
            queue.extend(near.tolist())
    return label


def multiply_blocks(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(hi, lo)`` between set keys, a star per component found in each block."""

    def multiply(block: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        sets = [shingle_set(text, words, hashes) for text in block["text"]]
        # A row whose text is not that of its set shares its id with another document.
        own = [i for i, s in enumerate(sets)
               if np.uint64(digest(s.tobytes())).astype(np.int64) == block["set_key"].iat[i]]
        keys = block["set_key"].to_numpy()[own]
        if len(own) < 2:
            return pd.DataFrame({"hi": [], "lo": []}, dtype="int64")
        other = keys[linked_labels([sets[i] for i in own], percent)]
        apart = keys != other
        return pd.DataFrame({"hi": np.maximum(keys, other)[apart], "lo": np.minimum(keys, other)[apart]})

    return members.groupBy("block", "left", "right").applyInPandas(multiply, "hi bigint, lo bigint")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the own one included.
    A null or blank text has no shingles and links with nothing.  A row without
    ``doc_id`` links with nothing and gets a null ``component_id``.  Rows that
    repeat a ``doc_id`` are judged by their own texts.
    """
    return linked_rows(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def linked_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``link_documents`` with their ``set_key`` and ``root``, a set key that stands for the component."""
    checkpoint_root(docs.sparkSession)
    features = shingle_counts(docs, words).checkpoint(eager=True)
    usable = features.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = usable.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("first")).select(
        "set_key", "first.doc_id", "first.n_shingles")

    # Sets that share a part, directly or through others, form a block.
    frequent = frequent_shingles(docs, features.count(), words)
    buckets = 1 + (sets.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES
    blocks = component_roots(part_links(set_parts(docs, words, percent, frequent, buckets)))
    inside = (sets.withColumn("tag", set_tag(F.col("set_key"))).join(blocks.withColumnRenamed("node", "tag"), "tag", "left")
              .select("set_key", "doc_id", "n_shingles", F.coalesce("root", "tag").alias("block")))

    # Chunks of large blocks: each row goes to every pair of chunks that holds its own.
    sized = inside.groupBy("block").agg(
        F.ceil(2 * F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).alias("n"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    chunks = F.when(F.col("n") <= 2, F.lit(1)).otherwise(F.col("n"))
    dealt = (inside.join(sized, "block").withColumn("chunks", chunks)
             .withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("chunks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
             .where("chunks = 1 OR own <> other")
             .select("doc_id", "set_key", "block", F.least("own", "other").alias("left"),
                     F.greatest("own", "other").alias("right"))).checkpoint(eager=True)
    if dealt.count() <= BROADCAST_ROWS:
        dealt = F.broadcast(dealt)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(dealt, "doc_id")
    roots = component_roots(multiply_blocks(texts, words, percent))

    rooted = sets.join(roots, sets["set_key"] == roots["node"], "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("set_key", "root", "component_id")
    return (features.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles", "set_key", "root", F.when(
                F.col("doc_id").isNotNull(),
                F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).alias("component_id")))


def keep_one_per_component(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest ``doc_id``; columns unchanged.

    Rows that repeat a ``doc_id`` are judged by their own texts.  Rows without ``doc_id`` come after all
    others.  Texts without shingles all stay.
    """
    # Ids for rows without one are large and may repeat.
    spare = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("bigint"), spare))
    repeated = F.count(F.lit(1)).over(Window.partitionBy("doc_id")) > 1
    marked = (linked_rows(named.select(F.col("_id").alias("doc_id"), "text"), words, percent)
              .withColumn("repeated", repeated).where("repeated OR doc_id <> component_id")
              .select(F.col("doc_id").alias("_id"), "repeated",
                      *[F.when(F.col("repeated"), F.col(c)).alias(c) for c in ("set_key", "root", "component_id")]))
    # As a stored table its size is known, and a small one spares the texts a shuffle.
    folder = job_dir(docs.sparkSession, "near-duplicates")
    marked.write.parquet(folder)
    marked = docs.sparkSession.read.schema(marked.schema).parquet(folder)
    single = named.join(marked.select("_id"), "_id", "left_anti").select(*docs.columns)
    several = marked.where("repeated").distinct()
    if several.isEmpty():
        return single

    @F.pandas_udf("bigint")
    def set_key(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        keys = [digest(shingle_set(text, words, hashes).tobytes()) for text in texts]
        return pd.Series(np.array(keys, np.uint64).view(np.int64))

    own = (named.join(several.select("_id").distinct(), "_id", "left_semi").withColumn("_set", set_key("text"))
           .join(several.select("_id", F.col("set_key").alias("_set"), F.col("root").alias("_root"),
                                F.col("component_id").alias("_smallest")), ["_id", "_set"]))
    first = F.row_number().over(Window.partitionBy("_root").orderBy("_set", "text"))
    filled = own.where("_root IS NOT NULL AND _id = _smallest").withColumn("_row", first).where("_row = 1")
    return single.unionByName(filled.select(*docs.columns)).unionByName(own.where("_root IS NULL").select(*docs.columns))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents at 90 % similarity of their three-word shingles."""
    return link_documents(read_table(spark, root, "documents"), words=3, percent=90)
