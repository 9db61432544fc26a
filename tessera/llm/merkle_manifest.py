"""A Merkle manifest of a dataset: one hash for all rows, and a short proof for each of them.

The rows of every group, in key order, are the leaves of a tree whose nodes hash up to eight
children; the groups' top nodes are the leaves of one more tree.  A node is labelled with the interval of leaf ranks
that it covers.  The labels do all the finding: a node's parent is the one interval of the next level that contains
its own, and its siblings are what the parent's interval holds besides.

Texts are hashed where they are read; only digests are moved.  Levels shrink eightfold, and what lies above a node
is found once for all leaves below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tessera.operators.ranking import global_ordinal
from tessera.session import checkpoint_root

FANOUT = 8
# Group tables up to this size are sent to all tasks.
BROADCAST_GROUPS = 10_000


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def record_digest(columns: list[Column]) -> Column:
    """The hash of a row: each value as its UTF-8 byte count, a colon and the value as text, or ``-`` for null."""

    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*map(field, columns)))


def leaves_in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``lo``, the rank from 0 inside the group, and ``size``, the group's rows.

    Nulls come first and form a group of their own.  Equal rows may take each other's places.
    """
    # The input's own order splits equal rows over sort partitions.
    numbered = global_ordinal(rows.withColumn("_tie_", F.monotonically_increasing_id()), [group, *order, "_tie_"], "_n_")
    groups = numbered.groupBy(F.col(group).alias("_group_")).agg(F.min("_n_").alias("_first_"), F.count(F.lit(1)).alias("size"))
    groups = groups.checkpoint(eager=True)
    if groups.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    return (numbered.join(groups, F.col(group).eqNullSafe(F.col("_group_")))
            .withColumn("lo", F.col("_n_") - F.col("_first_")).drop("_tie_", "_n_", "_first_", "_group_"))


def parents(nodes: DataFrame, group: str, level: int) -> DataFrame:
    """The nodes of ``level``, with the digests of their children by rank."""
    width = FANOUT ** level
    below = F.array_sort(F.collect_list(F.struct("lo", "digest")))
    return (nodes.groupBy(group, "size", F.floor(F.col("lo") / width).alias("_bucket_")).agg(below.alias("children"))
            .select(group, "size", (F.col("_bucket_") * width).alias("lo"),
                    F.least((F.col("_bucket_") + 1) * width, F.col("size")).alias("hi"), "children",
                    digest(F.array_join(F.col("children.digest"), "")).alias("digest")))


def grow(leaves: DataFrame, group: str) -> list[DataFrame]:
    """All levels from the leaves up; a group is in them up to the node that covers it whole, which may be its only leaf."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves.withColumn("hi", F.col("lo") + 1)]
    while FANOUT ** (len(levels) - 1) < largest:
        open_nodes = levels[-1].where(F.col("hi") - F.col("lo") < F.col("size"))
        levels.append(parents(open_nodes, group, len(levels)).checkpoint(eager=True))
    return levels


def step(children: Column, lo: Column) -> Column:
    """What a parent hashes before and after the child whose interval begins at ``lo``: its siblings' digests."""
    def side(keep) -> Column:
        return F.array_join(F.transform(F.filter(children, keep), lambda c: c["digest"]), "")

    return F.struct(side(lambda c: c["lo"] < lo).alias("before"), side(lambda c: c["lo"] > lo).alias("after"))


def with_paths(levels: list[DataFrame], group: str, tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, the steps from each to the root, and all else that ``tops`` has by group."""
    carried = [c for c in tops.columns if c not in (group, "path")]
    tops = tops.select(F.col(group).alias("_group_"), "path", *carried)
    found = None
    for level in reversed(range(len(levels))):
        nodes = levels[level]
        whole = F.col("hi") - F.col("lo") == F.col("size")
        placed = nodes.where(whole).join(tops, F.col(group).eqNullSafe(F.col("_group_"))).drop("_group_")
        if found is not None:
            width = FANOUT ** (level + 1)
            above = found.select(F.col(group).alias("_group_"), F.floor(F.col("lo") / width).alias("_bucket_"),
                                 F.col("lo").alias("_from_"), F.col("hi").alias("_to_"), F.col("children").alias("_siblings_"),
                                 "path", *carried)
            inside = (F.col(group).eqNullSafe(F.col("_group_")) & (F.floor(F.col("lo") / width) == F.col("_bucket_"))
                      & (F.col("lo") >= F.col("_from_")) & (F.col("hi") <= F.col("_to_")))
            contained = nodes.where(~whole).join(above, inside).withColumn(
                "path", F.concat(F.array(step(F.col("_siblings_"), F.col("lo"))), "path"))
            placed = placed.unionByName(contained.select(*placed.columns))
        found = placed
    return found


def fold(start: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, start, lambda h, s: digest(F.concat(s["before"], h, s["after"])))


def verify_rows(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Prove every row against the manifest of all rows.

    ``rows`` has the ``group`` and ``key`` columns, ``digest`` (the row as recorded) and ``found`` (the row as it is
    now).  Every row, changed or not, is folded with its siblings up to a root.  Returns the key, ``leaf``, ``subroot``
    (of the group), ``root``, ``proof_sha256`` (of the siblings' digests from the leaf to the root), ``folded_root`` (what
    the found row leads to) and ``verified``.  Rows with equal keys are ordered by digest.  An empty table has no root
    and gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    # Sorting samples its input first; a checkpoint keeps it from hashing all texts again for that.
    rows = rows.select(F.col(group).alias("_tree_"), F.col(key).alias("_key_"), "digest",
                       F.when(F.col("found") != F.col("digest"), F.col("found")).alias("found")).checkpoint(eager=True)
    levels = grow(leaves_in_order(rows, "_tree_", ["_key_", "digest"]), "_tree_")

    whole = [level.where("hi - lo = size").select("_tree_", "digest") for level in levels]
    upper = grow(leaves_in_order(reduce(DataFrame.unionByName, whole).withColumn("_all_", F.lit(0)), "_all_", ["_tree_"]), "_all_")
    root = upper[-1].select("_all_", F.array().cast("array<struct<before:string,after:string>>").alias("path"),
                            F.col("digest").alias("root"))
    tops = with_paths(upper, "_all_", root).select("_tree_", "path", F.col("digest").alias("subroot"), "root")
    proven = with_paths(levels, "_tree_", tops).select(
        F.col("_key_").alias(key), F.col("digest").alias("leaf"), "subroot", "root",
        digest(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")).alias("proof_sha256"),
        fold(F.coalesce("found", "digest"), F.col("path")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def verify_documents(docs: DataFrame) -> DataFrame:
    """Prove documents, whose text may have changed to ``found_text`` since, against their manifest by language."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    recorded, found = [record_digest([*map(F.col, columns), F.col(text)]) for text in ("text", "found_text")]
    return verify_rows(docs.select("lang", "doc_id", recorded.alias("digest"), found.alias("found")), "lang", "doc_id")
