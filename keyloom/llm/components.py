"""Connected components of link tables, and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, without its lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def join_by_hash(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """An equi-join that leaves Spark free to split the hot keys of ``left``.

    A side that was just grouped by the key is already partitioned by it, which
    would pin each key of the other side to one task.  Joining on a hash of the
    key as well makes both sides shuffle anew, so adaptive execution can split
    large partitions.  Null keys match nothing.
    """
    hashed = lambda df: df.withColumn("_key_hash", F.xxhash64(*[F.col(c) for c in on]))
    return hashed(left).join(hashed(right), [*on, "_key_hash"], how).drop("_key_hash")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as rows (src, dst).

    Returns (node, component) for every node of an edge, where the component is
    its smallest node.  Edges with a null end and loops to the same node are
    ignored; repeated edges count once; an empty table gives an empty result.

    Alternates two star operations until nothing changes: each node ties its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Minima are combined before the shuffle, and a hub's edges may be split over
    tasks.
    """
    a, b = edges.columns
    current = (edges.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    current, before = checkpointed(current), None
    while (state := _fingerprint(current)) != before and state[0]:
        before = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = join_by_hash(both.where("v > u"), least, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = join_by_hash(large, least, ["u"]).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.*").where("u != v").distinct()
        current = checkpointed(small)
    nodes = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
