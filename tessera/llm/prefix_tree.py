"""The tree of shared beginnings of conversations, for training or caching each of them once.

Conversations often branch off others: they repeat the first turns of a base conversation and go on
with turns of their own.  Their texts are never put together here.  A sequence of turns has a
fingerprint that follows from the fingerprints of its parts (an affine map over a prime field; joining
sequences composes the maps), so the fingerprint of every beginning of a branched conversation comes from
that of the base's head and those of its own turns.

Equal fingerprints name a node of the tree.  Every member of a node refers to the stored turn that the
node ends with, and these must agree in a digest of their own, so a collision is an error and never a wrong node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import checkpoint_root

# A Mersenne prime, and a multiplier without pattern.
PRIME = (1 << 127) - 1
MULTIPLIER = int.from_bytes(hashlib.sha256(b"turns").digest(), "big") % PRIME
# Conversation ids are written out for hashing in ranges of this width.
ID_RANGE = 4096

Map = tuple[int, int]
EMPTY: Map = (1, 0)


def join(first: Map, second: Map) -> Map:
    """The fingerprint of two sequences in a row."""
    return first[0] * second[0] % PRIME, (first[1] * second[0] + second[1]) % PRIME


def of_turn(digest: bytes) -> Map:
    return MULTIPLIER, int.from_bytes(digest[:16], "big") % PRIME


def as_key(fingerprint: Map) -> bytes:
    """A sequence's key; the multiplier's power in it tells lengths apart."""
    return (sum(fingerprint) % PRIME).to_bytes(16, "big")


BEGINNINGS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("turn_digest", pa.int64()), ("turn_bytes", pa.int64()), ("ends", pa.int64())])


def beginnings(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """Every beginning of every branched conversation, the empty one included, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation consists of the first ``head``
    (at most ``longest_head``) turns of the conversation ``base``, as far as it has them, and its own turns
    after as many.  Both are computed from ``conv_id``, and a base must be its own base.  Turns stand in order of ``turn``,
    nulls first, equal ones by role and digest; a null role or text is empty; rows without
    ``conv_id`` take no part.  ``ends`` is 1 for the beginning that is the whole conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), base.cast("bigint").alias("base_id"), head.cast("int").alias("head"),
        F.col("turn").cast("bigint"), role.alias("role"), F.octet_length(text).cast("bigint").alias("turn_bytes"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = conv_id = None
        base_head: list[tuple[bytes, int]] = []
        done, fingerprint, own = [], EMPTY, 0

        def add(digest: bytes, size: int) -> None:
            nonlocal fingerprint
            parent, fingerprint = done[-1], join(fingerprint, of_turn(digest))
            parent["ends"] = 0
            done.append({"conv_id": conv_id, "depth": parent["depth"] + 1, "node": as_key(fingerprint),
                         "parent": parent["node"], "turn_digest": int.from_bytes(digest[16:24], "big", signed=True),
                         "turn_bytes": size, "ends": 1})

        for batch in batches:
            for row_base, row_conv, length, size, digest in zip(
                    *[batch.column(c).to_pylist() for c in ("base_id", "conv_id", "head", "turn_bytes", "digest")], strict=True):
                if row_base != base_id:
                    base_id, base_head = row_base, []
                if row_conv != conv_id:
                    conv_id, own, fingerprint = row_conv, 0, EMPTY
                    done.append({"conv_id": conv_id, "depth": 0, "node": as_key(EMPTY), "parent": None,
                                 "turn_digest": 0, "turn_bytes": 0, "ends": 1})
                    if conv_id != base_id:
                        for stored in base_head[:length]:
                            add(*stored)
                own += 1
                if conv_id == base_id and own <= longest_head:
                    base_head.append((digest, size))
                if conv_id == base_id or own > length:
                    add(digest, size)
            # The last beginning may still grow.
            yield pa.RecordBatch.from_pylist(done[:-1], BEGINNINGS)
            done = done[-1:]
        if done:
            yield pa.RecordBatch.from_pylist(done, BEGINNINGS)

    in_order = rows.repartition("base_id").sortWithinPartitions(
        "base_id", F.col("conv_id") != F.col("base_id"), "conv_id", "turn", "role", "digest")
    return in_order.mapInArrow(follow, "conv_id bigint, depth bigint, node binary, parent binary, turn_digest bigint, "
                                       "turn_bytes bigint, ends bigint")


def id_list_digests(members: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of its ``conv_id`` values, ascending and joined by commas.

    The ids are written out range by range in many tasks; only the finished pieces of text run through one hash in order.
    """
    pieces = (members.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for next_node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if next_node == node:
                    hashed.update(b",")
                else:
                    done += [(node, hashed.hexdigest())] if hashed else []
                    node, hashed = next_node, hashlib.sha256()
                hashed.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                              pa.array([h for _, h in done], pa.string())], names=["node", "ends_sha256"])
        if hashed:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [hashed.hexdigest()]})

    return (pieces.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row per distinct beginning of the conversations that :func:`beginnings` describes.

    ``conv_id`` is the smallest member and ``depth`` the number of turns; together they are unique.
    ``parent_conv_id`` is the parent's smallest member, null for the root.  ``n_convs``, ``n_children`` and ``n_leaves``
    count members, children and childless nodes below (a childless node counts itself).  ``saved_tokens`` is what
    sharing saves in the subtree: a node's text bytes times its members but one.  ``ends_sha256`` hashes the ids of the
    conversations that end in the node.  No conversations give no rows.
    """
    checkpoint_root(turns.sparkSession)
    rows = beginnings(turns, base, head, longest_head).checkpoint(eager=True)
    same = F.min("turn_digest") == F.max("turn_digest")
    nodes = rows.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("ends").alias("n_ends"),
        F.when(same, F.max("turn_bytes")).otherwise(F.raise_error(F.lit("fingerprints of different turns collide")))
        .alias("turn_bytes")).checkpoint(eager=True)

    # A node's own figures lie with its smallest member.  Sums from the end of each conversation, added up over
    # a node's members, then hold every node below it exactly once.
    none = F.lit(0).cast("bigint")
    owned = nodes.select("conv_id", "depth", "node", none.alias("member"),
                         ((F.col("n_convs") - 1) * F.col("turn_bytes")).alias("saved"),
                         (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("leaves"))
    members = rows.select("conv_id", "depth", "node", F.lit(1).cast("bigint").alias("member"), none.alias("saved"),
                          none.alias("leaves"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    per_member = members.unionByName(owned).select(
        "node", "member", F.sum("saved").over(below).alias("saved"), F.sum("leaves").over(below).alias("leaves")).where("member = 1")
    children = nodes.where("parent IS NOT NULL").select(F.col("parent").alias("node"), none.alias("saved"), none.alias("leaves"),
                                                        F.lit(1).cast("bigint").alias("children"))
    sums = per_member.select("node", "saved", "leaves", none.alias("children")).unionByName(children).groupBy("node").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"), F.sum("children").alias("n_children"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = id_list_digests(rows.where("ends = 1").select("node", "conv_id"))
    return (nodes.join(parents, "parent", "left").join(sums, "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
