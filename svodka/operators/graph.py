"""Iterative graph jobs on DataFrames: connected components and PageRank.

Each round is a pair of joins and aggregations; after every round the state
is checkpointed to the shared checkpoint folder, which cuts the plan's
lineage (plans stay small and a lost executor recomputes one round only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from svodka.session import cut_lineage


def connected_components(memberships: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """Label every node with the smallest node of its component.

    ``memberships`` links nodes to shared tokens (a node with no token is its
    own component and must appear with a null token).  Nodes are comparable
    values (e.g. structs).  In every round a node takes the smallest label
    among nodes sharing a token with it, and then the label that this label
    had itself, so labels travel along a chain in steps that double.  Rounds
    end when no label changes, however long the chains are.  Each round is two
    grouped minimums, combined map-side, so a token shared by a huge number of
    nodes costs no more than its rows.
    """
    links = cut_lineage(memberships.where(F.col(token).isNotNull()).select(node, token).distinct())
    labels = cut_lineage(memberships.select(node).distinct().withColumn("label", F.col(node)))
    moved = True
    while moved:
        tok = links.join(labels, node).groupBy(token).agg(F.min("label").alias("tl"))
        via = links.join(tok, token).groupBy(node).agg(F.min("tl").alias("nl"))
        near = labels.join(via, node, "left").select(node, "label", F.least("label", "nl").alias("nl"))
        far = labels.select(F.col(node).alias("nl"), F.col("label").alias("fl"))
        new = cut_lineage(near.join(far, "nl").select(node, F.col("fl").alias("label"), (F.col("fl") < F.col("label")).alias("_moved")))
        moved = bool(new.where("_moved").take(1))
        labels = new.drop("_moved")
    return labels


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over ``nodes`` (column ``node``) and distinct ``edges``
    (``src``, ``dst``), with the rank of nodes without out-links spread over
    all nodes, so ranks always sum to one.  Stops when the largest change of
    any rank is below ``tol``."""
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    edges = cut_lineage(edges.select("src", "dst"))
    outdeg = cut_lineage(edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg")))
    ranks = nodes.select("node").withColumn("rank", F.lit(1.0 / n))
    ranks = cut_lineage(ranks)
    edges_w = cut_lineage(edges.join(outdeg, "src"))
    delta = None
    while delta is None or delta >= tol:
        with_out = ranks.join(outdeg.withColumnRenamed("src", "node"), "node", "left")
        dangling = with_out.where(F.col("outdeg").isNull()).agg(F.sum("rank")).first()[0] or 0.0
        contrib = (edges_w.join(ranks.withColumnRenamed("node", "src"), "src")
                          .groupBy("dst").agg(F.sum(F.col("rank") / F.col("outdeg")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
                    .select("node", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
                            F.col("rank").alias("_old")))
        new = cut_lineage(new)
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new.drop("_old")
    return ranks
