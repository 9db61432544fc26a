"""Trade references and the netting groups they belong to: ranks, components and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import graph
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

MEMBER, GROUP = "trade_ref_id", "trade_ref_group"


def _links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_links")


def connected_trade_groups(spark: SparkSession, root: str, max_rounds: int = 64) -> DataFrame:
    """Every distinct link labelled with the smallest group rank of its connected set."""
    return graph.connected_groups(_links(spark, root), MEMBER, GROUP, max_rounds).select(
        GROUP, MEMBER, "group_id")


def trade_group_sizes(spark: SparkSession, root: str, max_rounds: int = 64) -> DataFrame:
    """Groups, members and links of every connected set of trade groups."""
    checkpoint_root(spark)
    labelled = graph.connected_groups(_links(spark, root), MEMBER, GROUP, max_rounds).checkpoint(eager=True)
    return graph.component_sizes(labelled, MEMBER, GROUP)


def update_trade_groups(spark: SparkSession, known: DataFrame, new: DataFrame, folder: str, max_rounds: int = 64) -> DataFrame:
    """Add a day's new links to the connected sets of the known ones, and report the sets that new trades belong to.

    ``<folder>/known`` has the sets before, ``<folder>/updated`` every link with its set afterwards.  Per set with a new trade:
    ``set_name`` (its smallest group), ``known_sets`` (0: created, 1: extended, more: merged), ``new_trades`` and ``trades``.
    """
    checkpoint_root(spark)
    graph.named_sets(known, MEMBER, GROUP, max_rounds).write.mode("overwrite").parquet(f"{folder}/known")
    sets = spark.read.parquet(f"{folder}/known")
    added, touched = graph.touched_sets(sets, new, MEMBER, GROUP, max_rounds)
    touched, added = touched.checkpoint(eager=True), added.checkpoint(eager=True)
    moved = sets.withColumnRenamed("set_name", "old_name").join(touched, "old_name", "left").select(
        GROUP, MEMBER, F.coalesce("set_name", "old_name").alias("set_name"))
    moved.unionByName(added).distinct().write.mode("overwrite").parquet(f"{folder}/updated")

    members = sets.select(MEMBER, F.col("set_name").alias("old_name")).distinct()
    fresh = added.select(MEMBER, "set_name").distinct().join(members.select(MEMBER), MEMBER, "left_anti")
    sizes = members.join(touched, "old_name").groupBy("set_name").agg(F.count(F.lit(1)).alias("known_trades"))
    merged = touched.groupBy("set_name").agg(F.count(F.lit(1)).alias("known_sets"))
    return (fresh.groupBy("set_name").agg(F.count(F.lit(1)).alias("new_trades")).join(merged, "set_name", "left")
            .join(sizes, "set_name", "left")
            .select("set_name", F.coalesce("known_sets", F.lit(0)).alias("known_sets"), "new_trades",
                    (F.coalesce("known_trades", F.lit(0)) + F.col("new_trades")).alias("trades")))


def trade_group_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct groups numbered 1..n in binary string order."""
    ranks = graph.group_ranks(_links(spark, root).withColumnRenamed(GROUP, "group"))
    return ranks.select(ranks["group"].alias(GROUP), "rank")


def trade_label_round(spark: SparkSession, root: str) -> DataFrame:
    """One round of minimum-label propagation from group ranks, per distinct link."""
    return graph.label_round(_links(spark, root), MEMBER, GROUP)


def trade_single_group_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether every trade reference belongs to exactly one group."""
    return graph.single_label_check(_links(spark, root), MEMBER, GROUP)


def trade_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per column, null counted as a value, and whether a null occurs."""
    return graph.distinct_counts(_links(spark, root), [MEMBER, GROUP])


_EDGES = ("SELECT DISTINCT trade_ref_group AS g, trade_ref_id AS m FROM trade_links "
          "WHERE trade_ref_group IS NOT NULL AND trade_ref_id IS NOT NULL")

TRADE_GROUP_RANKS_SQL = """
SELECT trade_ref_group, row_number() OVER (ORDER BY trade_ref_group) AS rank
FROM (SELECT DISTINCT trade_ref_group FROM trade_links WHERE trade_ref_group IS NOT NULL)
"""

TRADE_LABEL_ROUND_SQL = f"""
WITH e AS ({_EDGES}),
r AS (SELECT trade_ref_group AS g, rank FROM ({TRADE_GROUP_RANKS_SQL})),
ml AS (SELECT m, min(rank) AS member_label FROM e JOIN r USING (g) GROUP BY m),
gl AS (SELECT g, min(member_label) AS group_label FROM e JOIN ml USING (m) GROUP BY g)
SELECT e.g AS trade_ref_group, e.m AS trade_ref_id, member_label, group_label
FROM e JOIN ml USING (m) JOIN gl USING (g)
"""

TRADE_SINGLE_GROUP_CHECK_SQL = """
WITH v AS (SELECT count(*) AS n FROM (SELECT DISTINCT trade_ref_id FROM trade_links)),
p AS (SELECT count(*) AS n FROM (SELECT DISTINCT trade_ref_id, trade_ref_group FROM trade_links))
SELECT 'trade_ref_id' AS column_name, v.n AS "values", p.n AS pairs, v.n = p.n AS single_label FROM v, p
"""

TRADE_DISTINCT_COUNTS_SQL = """
SELECT 'trade_ref_id' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT trade_ref_id FROM trade_links)) AS distinct_values,
       (SELECT count(*) > 0 FROM trade_links WHERE trade_ref_id IS NULL) AS has_null
UNION ALL
SELECT 'trade_ref_group',
       (SELECT count(*) FROM (SELECT DISTINCT trade_ref_group FROM trade_links)),
       (SELECT count(*) > 0 FROM trade_links WHERE trade_ref_group IS NULL)
"""

# Components by iterating min-label propagation to a fixed point over the links.
CONNECTED_TRADE_GROUPS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
r AS (SELECT g, row_number() OVER (ORDER BY g) AS rank FROM (SELECT DISTINCT g FROM e)),
reach(g, lab) AS (
  SELECT g, rank FROM r
  UNION
  SELECT e2.g, reach.lab FROM reach JOIN e e1 ON e1.g = reach.g JOIN e e2 ON e2.m = e1.m
),
lab AS (SELECT g, min(lab) AS group_id FROM reach GROUP BY g)
SELECT e.g AS trade_ref_group, e.m AS trade_ref_id, group_id FROM e JOIN lab USING (g)
"""

TRADE_GROUP_SIZES_SQL = f"""
WITH comp AS ({CONNECTED_TRADE_GROUPS_SQL})
SELECT group_id, count(DISTINCT trade_ref_group) AS n_groups, count(DISTINCT trade_ref_id) AS n_members,
       count(*) AS n_links FROM comp GROUP BY group_id
"""
