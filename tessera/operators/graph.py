"""Grouping transitively linked records: connected components of a member-group graph.

Members and groups are separate node sets.  Nodes get dense long ids (groups
first, in string order, so a group's id is its rank), and components are found
with the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which needs a number
of rounds logarithmic in the graph size rather than linear in its diameter.
Each round is checkpointed so the plan does not grow, and a job that reaches the
round limit fails rather than return partial labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.operators.ranking import global_ordinal
from tessera.session import checkpoint_root


def link_edges(df: DataFrame, member: str, group: str) -> DataFrame:
    """Distinct ``(group, member)`` edges with both ends present."""
    return (df.where(F.col(member).isNotNull() & F.col(group).isNotNull())
            .select(F.col(group).alias("group"), F.col(member).alias("member")).distinct())


def group_ranks(groups: DataFrame) -> DataFrame:
    """Distinct non-null values of ``group`` numbered 1..n in binary string order: ``(group, rank)``."""
    return global_ordinal(groups.select("group").where("group IS NOT NULL").distinct(), ["group"], "rank")


# Member ids start above every possible group rank, so a component's smallest
# node is always its smallest-ranked group.
MEMBER_ID_OFFSET = 1 << 40


def node_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long ids: groups 1..G by rank; members unique ids above ``MEMBER_ID_OFFSET``.

    Member ids need no order, only uniqueness, so they come from
    ``monotonically_increasing_id`` over the distinct members, checkpointed so a
    retried stage sees the same ids.
    """
    checkpoint_root(edges.sparkSession)
    ranks = group_ranks(edges)
    member_ids = (edges.select("member").distinct()
                  .withColumn("member_id", F.monotonically_increasing_id() + F.lit(MEMBER_ID_OFFSET))
                  .checkpoint(eager=True))
    return ranks, member_ids


def _large_star(e: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the node's smallest neighbour (or itself).

    The minimum is aggregated before the shuffle, and a plain join brings it back to the
    edges, so adaptive execution can split the edges of a hub over many tasks.
    """
    sym = (e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
           .unionByName(e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))
    m = sym.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("mv", "u").alias("m"))
    return (sym.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")))


def _small_star(e: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    down = e.join(m, "hi").select(F.col("lo").alias("v"), "m")
    own = m.select(F.col("hi").alias("v"), "m")
    return (down.unionByName(own).where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _is_star_forest(e: DataFrame) -> bool:
    """True when every child has one parent and no parent is itself a child.

    Then every component is a star around its smallest node, which is where the
    alternating steps stop; the check needs no comparison with the last round.
    """
    counts = e.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("hi").alias("k")).first()
    if counts["n"] != counts["k"]:
        return False
    parents = e.select(F.col("lo").alias("node")).distinct()
    children = e.select(F.col("hi").alias("node"))
    return parents.join(children, "node", "left_semi").limit(1).count() == 0


def component_roots(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """For undirected long edges ``(hi, lo)`` with ``hi > lo``: ``(node, root)`` per non-root node.

    ``root`` is the smallest node id of the node's component; roots themselves
    have no row.  Raises ``RuntimeError`` if ``max_rounds`` pass without convergence.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select("hi", "lo").distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(current):
            return current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    if _is_star_forest(current):
        return current.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")


def connected_groups(df: DataFrame, member: str, group: str, max_rounds: int = 64) -> DataFrame:
    """Distinct ``(group, member)`` edges labelled with their component's ``group_id``.

    ``group_id`` is the smallest rank, in string order, of the groups in the
    component, so ids are sparse.  Null-ended rows are dropped first.
    """
    edges = link_edges(df, member, group)
    ranks, member_ids = node_ids(edges)
    numbered = edges.join(ranks, "group").join(member_ids, "member")
    roots = component_roots(
        numbered.select(F.col("member_id").alias("hi"), F.col("rank").alias("lo")), max_rounds)
    labelled = ranks.join(roots, ranks["rank"] == roots["node"], "left").select(
        "group", F.coalesce(F.col("root"), F.col("rank")).alias("group_id"))
    return edges.join(labelled, "group").select(
        F.col("group").alias(group), F.col("member").alias(member), "group_id")


def named_sets(df: DataFrame, member: str, group: str, max_rounds: int = 64) -> DataFrame:
    """Distinct ``(group, member)`` edges with ``set_name``, the smallest group name of their component."""
    labelled = connected_groups(df, member, group, max_rounds)
    names = labelled.groupBy("group_id").agg(F.min(group).alias("set_name"))
    return labelled.join(names, "group_id").select(group, member, "set_name")


def touched_sets(known: DataFrame, new: DataFrame, member: str, group: str, max_rounds: int = 64) -> tuple[DataFrame, DataFrame]:
    """What ``new`` links do to ``known`` sets (from :func:`named_sets`), without grouping the known links again.

    Each known set counts as one group, so only the new links and the sets they touch are connected.  Returns the new edges
    with their ``set_name`` from now on, and the touched sets as ``old_name, set_name``.
    """
    edges = link_edges(new, member, group)
    set_of_group = known.select(F.col(group).alias("group"), F.col("set_name").alias("old_name")).distinct()
    set_of_member = known.select(F.col(member).alias("member"), F.col("set_name").alias("old_name")).distinct()
    by_group = edges.join(set_of_group, "group", "left").withColumn("node", F.coalesce("old_name", "group")).checkpoint(eager=True)
    # A member that is known already links its own set too.
    by_member = edges.select("member").distinct().join(set_of_member, "member").withColumn("node", F.col("old_name"))
    links = by_group.select("node", "member", "old_name").unionByName(by_member.select("node", "member", "old_name"))
    now = named_sets(links, "member", "node", max_rounds).select("node", "set_name").distinct().checkpoint(eager=True)
    merged = links.where("old_name IS NOT NULL").select("node", "old_name").distinct().join(now, "node").select("old_name", "set_name")
    return by_group.join(now, "node").select(F.col("group").alias(group), F.col("member").alias(member), "set_name"), merged


def component_sizes(labelled: DataFrame, member: str, group: str) -> DataFrame:
    """Per ``group_id``: distinct groups, members and links, each counted from a distinct set."""
    n_links = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_links"))
    n_groups = (labelled.select("group_id", group).distinct()
                .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_groups")))
    n_members = (labelled.select("group_id", member).distinct()
                 .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members")))
    return (n_groups.join(n_members, "group_id").join(n_links, "group_id")
            .select("group_id", "n_groups", "n_members", "n_links"))


def label_round(df: DataFrame, member: str, group: str) -> DataFrame:
    """One round of minimum-label propagation starting from the ranks of all groups.

    Members take the smallest rank of their groups; groups then take the smallest
    member label.  Returns one row per distinct edge with both labels.  Groups without
    members have a rank too, though no edge.
    """
    edges = link_edges(df, member, group)
    ranks = group_ranks(df.select(F.col(group).alias("group")))
    ranked = edges.join(ranks, "group")
    member_label = ranked.groupBy("member").agg(F.min("rank").alias("member_label"))
    group_label = (edges.join(member_label, "member")
                   .groupBy("group").agg(F.min("member_label").alias("group_label")))
    return (edges.join(member_label, "member").join(group_label, "group")
            .select(F.col("group").alias(group), F.col("member").alias(member),
                    "member_label", "group_label"))


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: distinct values with null counted as one value, and whether a null occurs."""
    aggs = []
    for c in columns:
        aggs.append(F.count_distinct(F.struct(F.col(f"`{c}`"))).alias(f"d_{c}"))
        aggs.append(F.max(F.col(f"`{c}`").isNull()).alias(f"n_{c}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").alias("distinct_values"),
                              F.coalesce(F.col(f"n_{c}"), F.lit(False)).alias("has_null"))
                     for c in columns])
    return wide.select(F.inline(rows))


def single_label_check(df: DataFrame, column: str, label: str) -> DataFrame:
    """Whether each value of ``column`` carries exactly one ``label`` (nulls count as values)."""
    counts = df.agg(F.count_distinct(F.struct(F.col(column))).alias("values"),
                    F.count_distinct(F.struct(F.col(column), F.col(label))).alias("pairs"))
    return counts.select(F.lit(column).alias("column_name"), "values", "pairs",
                         (F.col("values") == F.col("pairs")).alias("single_label"))

