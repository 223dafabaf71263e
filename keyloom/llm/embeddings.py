"""Near-duplicate embeddings by random hyperplanes, with exact cosines.

The signs of a vector's products with random hyperplanes are its bucket in a
hash table; near vectors share a bucket in at least one of many tables.  All
pairs in a bucket get their exact cosine in double precision.  Tasks report how
many links each vector has and enough links to keep each group connected, never
the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.components import checkpointed, connected_components, join_by_hash
from keyloom.llm.grouped import map_groups

#: Members of a bucket that one task compares with each other.
BLOCK = 1024
#: Small tables have this many hyperplanes per hash table.
LEAST_BITS = 10


def tables_needed(cosine: float, bits: int, miss: float) -> int:
    """How many tables let a pair at ``cosine`` share no bucket with a chance of at most ``miss``."""
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(miss) / math.log1p(-same))


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """id and v of the rows that can have a cosine, in the precision they are stored in.

    Left out are null vectors, those with null or non-finite components, zero
    vectors, and rows without an id.
    """
    kind = "float" if dict(vectors.dtypes)[embedding] == "array<float>" else "double"
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast(f"array<{kind}>").alias("v"))
            .where(F.col("v").isNotNull() & F.col("id").isNotNull() & sound & F.exists("v", lambda x: x != 0)))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; tiny and huge components keep their squares in range."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _signatures(vectors: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """Adds keys, the vector's bucket in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            flat, at = lists.flatten().to_numpy(), np.cumsum(sizes) - sizes
            keys = np.zeros((len(batch), tables), np.int32)
            for d in np.unique(sizes):
                if d not in planes:
                    planes[d] = np.random.Generator(np.random.PCG64([seed, int(d)])).standard_normal((int(d), tables * bits))
                rows = np.flatnonzero(sizes == d)
                signs = unit_rows(flat[at[rows, None] + np.arange(d)]) @ planes[d] > 0
                keys[rows] = signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], ["id", "v", "keys"])

    return vectors.mapInArrow(run, f"id long, v {dict(vectors.dtypes)['v']}, keys array<int>")


def _links_in_buckets(table: pa.Table, bounds: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """Per vector of a bucket: links found here first, and the smallest vector they lead to inside the bucket."""
    ids, home, number, guest = (table.column(c).to_numpy() for c in ("id", "home", "number", "guest"))
    vectors, buckets = (table.column(c).combine_chunks() for c in ("v", "keys"))
    vectors, buckets = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (vectors, buckets))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo < 2:
            continue
        v, keys = vectors.slice(lo, hi - lo), buckets.slice(lo, hi - lo)
        sizes = np.diff(v.offsets.to_numpy())
        flat, at = v.flatten().to_numpy(), np.cumsum(sizes) - sizes
        keys = keys.flatten().to_numpy().reshape(hi - lo, -1)[:, :number[lo]]
        for d in np.unique(sizes):
            rows = np.flatnonzero(sizes == d)
            own = unit_rows(flat[at[rows, None] + np.arange(d)])
            a, b = np.nonzero(own @ own.T >= cosine)
            # Blocks of a bucket meet in pairs; pairs inside a block count where it meets itself.
            mixed = guest[lo + rows].any()
            once = (a < b) & ((home[lo + rows][a] != home[lo + rows][b]) | ~mixed)
            a, b = rows[a[once]], rows[b[once]]
            for i in range(0, keys.shape[1], 8):  # pairs that shared a bucket in an earlier table were counted there
                new = ~(keys[a, i:i + 8] == keys[b, i:i + 8]).any(axis=1)
                a, b = a[new], b[new]
            if not len(a):
                continue
            links = np.bincount(a, minlength=hi - lo) + np.bincount(b, minlength=hi - lo)
            mine = ids[lo:hi]
            least = mine.copy()
            while True:
                before = least.copy()
                np.minimum.at(least, a, before[b])
                np.minimum.at(least, b, before[a])
                if (least == before).all():
                    break
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (mine[some], links[some], least[some])], ["id", "links", "least"])


def bits_needed(count: int) -> int:
    """Hyperplanes per table that leave about BLOCK of ``count`` unlike vectors in a bucket, from LEAST_BITS to 30."""
    return min(max(LEAST_BITS, math.ceil(math.log2(max(count, 1) / BLOCK))), 30)


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.9,
                           bits: int | None = None, miss: float = 1e-4, seed: int = 11) -> DataFrame:
    """vec_id, n_links and component_id of every row.

    Vectors are linked if their cosine is at least ``cosine``.  n_links counts
    the vectors linked directly, component_id is the smallest id that links lead
    to, the own one included.  Null and zero vectors, and those with null or
    non-finite components, link with nothing; nor do vectors of different
    lengths.  Rows that share an id belong together and have their links added.

    ``bits`` hyperplanes make a table.  By default they grow with the logarithm
    of the number of vectors, so that unlike vectors fill about one block per
    bucket at any size.  A pair right at ``cosine`` is missed with a chance of at
    most ``miss``.
    """
    bits = bits or bits_needed(vectors.count())
    tables = tables_needed(cosine, bits, miss)
    signed = checkpointed(_signatures(usable_vectors(vectors, vec_id, embedding), bits, tables, seed))
    rows = signed.select("id", F.posexplode("keys").alias("number", "key")).withColumn(
        "bucket", F.col("number").cast("long") * (1 << bits) + F.col("key"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    blocks = F.col("blocks")
    home = F.pmod(F.xxhash64("id"), blocks.cast("long")).cast("int")
    # Block i meets every block j; the pair is named by the smaller one first.
    meets = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda other: F.least("home", other).cast("long") * blocks + F.greatest("home", other))
    placed = (join_by_hash(rows, sizes, ["bucket"]).withColumn("home", home)
              .select("bucket", "number", "id", "home", "blocks", F.explode(meets).alias("meeting"))
              .withColumn("guest", F.expr("meeting div blocks != meeting % blocks")).drop("blocks"))
    members = join_by_hash(placed, signed, ["id"])
    found = checkpointed(map_groups(members, ["bucket", "meeting"], lambda t, b: _links_in_buckets(t, b, cosine), "id long, links long, least long"))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    parts = connected_components(found.select("id", "least").distinct())
    named = vectors.select(F.col(vec_id).cast("long").alias("id"))
    result = join_by_hash(join_by_hash(named, counts, ["id"], "left"), parts.withColumnRenamed("node", "id"), ["id"], "left")
    return result.select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id"))
