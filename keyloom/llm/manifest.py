"""A manifest of a dataset that proves of every row that it is unchanged.

Every row has a digest.  The digests of a source's rows are leaves of a tree in
which 16 neighbours at a time are hashed into their parent, and the sources'
roots are leaves of one more tree.  Who knows the last root can check any row
with the digests beside its way up, and needs no other row.

The trees are kept as records from a digest to the digests it was made of, so
that equal subtrees are one record.  Proofs are found from the root down: the
hexadecimal digits of a row's place say which child to follow, and the children
passed by are the proof.  Rows under one node share its part of the way, so a
node is opened once however many rows are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.components import checkpointed

CHILDREN = 16
_STEPS = "array<struct<left:string,right:string>>"


def digest_of(*columns: Column | str) -> Column:
    """Digest of a row's values: each as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    def one(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(one, columns)), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds tree, the number of the row's group among all groups, place, its number inside the group, and width, the group's size.

    Numbers start at 0; nulls come first, texts in order of their bytes.  Rows are
    sorted once into ranges, so a group may be spread over any number of tasks;
    only the ranges' sizes are added up.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = checkpointed(ranged.withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.spark_partition_id()))
    pieces = rows.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumns({"_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), "width": F.sum("_n").over(Window.partitionBy(group))})
    # A group's first piece numbers it: by range, then by its place in the range.
    starts = pieces.where("_before = 0").select(F.col(group).alias("_group"), "_first", "_range")
    in_range = Window.partitionBy("_range").orderBy("_first")
    starts = starts.withColumn("_nth", F.row_number().over(in_range) - 1)
    ranges = starts.groupBy("_range").agg(F.count("*").alias("_groups"))
    ranges = ranges.select("_range", (F.sum("_groups").over(Window.orderBy("_range")) - F.col("_groups")).alias("_skipped"))
    starts = starts.join(ranges, "_range").select("_group", (F.col("_skipped") + F.col("_nth")).alias("tree"))
    pieces = pieces.join(starts, pieces[group].eqNullSafe(starts["_group"])).select(
        F.col("_group"), F.col("_range").alias("_in"), "_first", "_before", "tree", "width")
    found = rows.join(pieces, rows[group].eqNullSafe(pieces["_group"]) & (rows["_range"] == pieces["_in"]))
    return found.withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_range", "_group", "_in", "_first", "_before")


def _grow(leaves: DataFrame, folder: str) -> DataFrame:
    """Writes the records of all trees, a folder for each height; returns tree, digest and height of the roots.

    ``leaves`` has tree, place, width (the number of the tree's leaves) and digest.
    """
    level, height, roots = leaves, 0, None
    while True:
        done = level.where("width = 1").select("tree", "digest", F.lit(height).alias("height"))
        roots = done if roots is None else roots.unionByName(done)
        rest = level.where("width > 1")
        if rest.isEmpty():
            return checkpointed(roots)
        height += 1
        parents = (rest.groupBy("tree", F.expr(f"place div {CHILDREN}").alias("place"), F.ceil(F.col("width") / CHILDREN).alias("width"))
                   .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("children")))
        parents = parents.withColumn("children", F.col("children.digest"))
        path = f"{folder}/height={height}"
        parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(path)
        level = leaves.sparkSession.read.parquet(path).select("tree", "place", "width", "digest")


def write_manifest(rows: DataFrame, folder: str, group: str = "source", order: str = "doc_id", digest: str = "digest") -> None:
    """Writes the manifest of ``rows`` into ``folder``, which must not exist yet.

    Rows of one ``group`` are ordered by ``order`` and then by digest; nulls
    come first in both, and repeated rows are leaves each.  All columns of
    ``rows`` stay with the leaves, but for those named tree, place and width, which
    are replaced.  An empty table has a manifest without a root.
    """
    spark = rows.sparkSession
    numbered(rows.drop("tree", "place", "width"), group, [order, digest]).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves").select("tree", "place", "width", F.col(digest).alias("digest"))
    roots = _grow(leaves, f"{folder}/trees")
    roots = roots.withColumn("width", F.lit(roots.count()))
    roots.write.parquet(f"{folder}/roots")
    tops = roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "width", "digest")
    _grow(tops, f"{folder}/top").write.parquet(f"{folder}/root")


def read_root(spark: SparkSession, folder: str) -> str | None:
    """The digest that stands for the whole dataset; null if it has no rows."""
    found = spark.read.parquet(f"{folder}/root").first()
    return found and found.digest


def _descend(roots: DataFrame, wanted: DataFrame, folder: str) -> DataFrame:
    """Adds to the rows of ``wanted`` (tree, place, width, ...) the steps from the root of their tree down to them.

    ``roots`` has tree, digest, height, steps and columns that are handed down.
    """
    spark, frontier = roots.sparkSession, None
    highest = roots.agg(F.max("height")).first()[0] or 0
    carried = [c for c in roots.columns if c not in ("tree", "digest", "height", "steps")]
    for height in range(highest, 0, -1):
        here = roots.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "digest", "steps", *carried)
        frontier = here if frontier is None else frontier.unionByName(here)
        records = spark.read.parquet(f"{folder}/height={height}").select("digest", "children").dropDuplicates(["digest"])
        opened = frontier.join(records, "digest").withColumnRenamed("place", "_parent").drop("digest")
        below = wanted if height == 1 else wanted.select("tree", F.expr(f"place div {CHILDREN ** (height - 1)}").alias("place")).distinct()
        below = below.withColumn("_parent", F.expr(f"place div {CHILDREN}"))
        digit = (F.col("place") % CHILDREN).cast("int")
        side = lambda start, length: F.array_join(F.slice("children", start, length), "")
        step = F.struct(side(F.lit(1), digit).alias("left"), side(digit + 2, F.lit(CHILDREN)).alias("right"))
        frontier = opened.join(below, ["tree", "_parent"]).withColumns(
            {"steps": F.concat("steps", F.array(step)), "digest": F.get("children", digit)}).drop("_parent", "children")
    alone = wanted.where("width = 1").join(roots.where("height = 0").drop("height", "digest"), "tree")
    return alone if frontier is None else alone.unionByName(frontier.select(alone.columns))


def find_proofs(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """The leaves of a manifest with subroot, root and ``proof``, the steps from the leaf up to the root.

    A step has the digests left and right of the way, each joined into one text.
    ``wanted`` has columns of the leaves, such as doc_id, and names those to
    find; without it all are found.
    """
    leaves = spark.read.parquet(f"{folder}/leaves")
    if wanted is not None:
        leaves = leaves.join(wanted.distinct(), wanted.columns, "left_semi")
    root, roots = spark.read.parquet(f"{folder}/root"), spark.read.parquet(f"{folder}/roots")
    top = root.select("tree", "digest", "height", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("root"))
    trees = roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "width", F.col("digest").alias("subroot"), F.col("height").alias("_height"))
    found = checkpointed(_descend(top, trees, f"{folder}/top"))
    starts = found.select(F.col("place").alias("tree"), F.col("subroot").alias("digest"), F.col("_height").alias("height"), "steps", "subroot", "root")
    kept = leaves.select(F.struct(*leaves.columns).alias("_leaf"), "tree", "place", "width")
    return _descend(starts, kept, f"{folder}/trees").select("_leaf.*", "subroot", "root", F.reverse("steps").alias("proof")).drop("tree", "place", "width")


def fold_proof(digest: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a row with this digest leads to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def digest_of_proof(proof: Column | str = "proof") -> Column:
    """Digest of all digests in a proof, from the leaf's neighbours up, left to right."""
    return F.sha2(F.aggregate(proof, F.lit(""), lambda before, step: F.concat(before, step["left"], step["right"])), 256)
