"""Hard negatives for training embeddings, with exact integer scores.

Vectors are made integer, so that scores have no rounding and ties are real.
Matrix products of integers are slow, those of float32 are fast but exact only
up to 2**24.  So every vector is kept as its residues modulo a few small
primes: products of residues stay small enough for float32, and the residues of
a score give back the signed score by Chinese remaindering.

Anchors meet all vectors block by block, in two passes.  The first finds each
anchor's positives, the second takes the vectors of other labels whose scores
lie in a window below each positive's score.  A task only hands on its best
few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.components import checkpointed
from keyloom.llm.grouped import map_groups

#: Anchors and vectors that one task compares with each other.
BLOCK = 8192
#: Sides of the part of the score matrix that is held at a time.
ANCHORS_AT_ONCE, VECTORS_AT_ONCE = 512, 4096
#: Components multiplied in one float32 product; longer vectors are added up in pieces.
WIDTH = 256


def primes_for(width: int, largest: int) -> list[int]:
    """Primes that keep sums of ``width`` products of residues below 2**24 and tell scores up to ``largest`` in size apart."""
    limit = int(2 * (2 ** 24 / min(width, WIDTH)) ** 0.5)
    is_prime = lambda n: all(n % d for d in range(2, int(n ** 0.5) + 1))
    found, product = [], 1
    while product <= 2 * largest + 1:
        limit = next(n for n in range(limit - 1, 2, -1) if is_prime(n))
        found.append(limit)
        product *= limit
    return found


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The integer rows modulo each prime, as float32 between -p/2 and p/2."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """The integer products of all rows of two matrices given by their residues.

    Mixed radix digits are worked out prime by prime; their sum may wrap around
    in 64 bits on the way, but not in the end.
    """
    digits: list[np.ndarray] = []
    for a, b, p in zip(left, right, primes):
        digit = np.zeros((len(a), len(b)), np.int32)
        for i in range(0, a.shape[1], WIDTH):
            digit = (digit + (a[:, i:i + WIDTH] @ b[:, i:i + WIDTH].T).astype(np.int32)) % p
        for known, q in zip(digits, primes):
            digit = (digit - known) % p * pow(q, -1, p)
        # Centred digits make the score signed.
        digits.append((digit + p // 2) % p - p // 2)
    total = digits[-1].astype(np.int64)
    for digit, p in zip(digits[-2::-1], primes[len(digits) - 2::-1]):
        total = total * np.int64(p) + digit
    return total


def best_columns(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``n`` highest allowed scores; of equal scores the first columns."""
    least = np.iinfo(np.int64).min
    open_ = np.where(allowed, scores, least)
    if scores.shape[1] > n:
        limit = np.partition(open_, scores.shape[1] - n, axis=1)[:, -n, None]
        allowed = allowed & (open_ >= limit)
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < n], column[rank < n]


def scored_rows(vectors: DataFrame, vec_id: str, embedding: str, label: str, scale: int) -> DataFrame:
    """id, label and integer components v of the rows that take part; of rows with one id the smallest counts."""
    x = F.col(embedding).cast("array<double>")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.where(F.col(embedding).isNotNull() & sound).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v")).dropna()
    return rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")


def _meetings(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int) -> DataFrame:
    """Anchors and vectors dealt into blocks, with a copy of each block for every block of the other side."""
    across, down = -(-n_anchors // BLOCK), -(-n_rows // BLOCK)
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    guests = anchors.withColumn("across", place(across)).withColumn("down", every(down)).withColumn("is_row", F.lit(0))
    hosts = rows.withColumn("down", place(down)).withColumn("across", every(across)).withColumn("is_row", F.lit(1))
    return guests.unionByName(hosts, allowMissingColumns=True)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


def _compare(table: pa.Table, bounds: np.ndarray, primes: list[int], select) -> Iterator[pa.RecordBatch]:
    """Hands the scores of every pair of blocks to ``select`` in parts, with the vectors of each part in order of id."""
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        group = table.slice(lo, hi - lo)
        is_row = group.column("is_row").to_numpy() == 1
        guests, hosts = group.filter(pa.array(~is_row)), group.filter(pa.array(is_row)).sort_by("id")
        if not len(guests) or not len(hosts):
            continue
        for j in range(0, len(hosts), VECTORS_AT_ONCE):
            host = hosts.slice(j, VECTORS_AT_ONCE)
            right = residues(_matrix(host.column("v")), primes)
            for i in range(0, len(guests), ANCHORS_AT_ONCE):
                guest = guests.slice(i, ANCHORS_AT_ONCE)
                scores = exact_products(residues(_matrix(guest.column("v")), primes), right, primes)
                yield from select(guest, host, scores)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))


def _ranked(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A score is the product of two vectors whose components x became
    floor(scale * x).  An anchor's positives are its ``positives`` best other
    vectors of the same label.  Each positive's negatives are the ``negatives``
    best vectors of other labels that score between ``lowest`` and ``highest``
    percent of it; equal scores rank by id.

    Rows with a null id, label or vector, or with null or non-finite
    components, take no part; of rows that share an id, one does.  Vectors must
    have one length, and scores must fit into 64 bits; other tables raise
    ``ValueError``.  ``is_anchor`` is a condition on the given columns.
    """
    marked = vectors.where(is_anchor).select(F.col(vec_id).cast("long").alias("id")).distinct()
    rows = checkpointed(scored_rows(vectors, vec_id, embedding, label, scale))
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n_rows, norm, shortest, width = rows.agg(F.count("*"), F.max(norm), F.min(F.size("v")), F.max(F.size("v"))).first()
    if n_rows and shortest != width:
        raise ValueError(f"vectors have {shortest} to {width} components")
    if norm and norm >= 2 ** 62:
        raise ValueError("scores do not fit into 64 bits")
    # No product is larger than the greatest squared length; a little more covers its rounding.
    primes = primes_for(max(width or 1, 1), int((norm or 0) * 1.001) + 1)
    rows = rows.withColumn("v", F.col("v").cast("array<int>"))  # safe below the limit
    anchors = rows.join(marked, "id", "left_semi")
    n_anchors = anchors.count()
    if not n_anchors:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    def same_label(guest: pa.Table, host: pa.Table, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        one, all_ = (t.column("id").to_numpy() for t in (guest, host))
        fits = (guest.column("label").to_numpy()[:, None] == host.column("label").to_numpy()) & (one[:, None] != all_)
        a, b = best_columns(scores, fits, positives)
        yield _batch(id=one[a], other=all_[b], score=scores[a, b])

    met = map_groups(_meetings(anchors, rows, n_anchors, n_rows), ["across", "down"],
                     lambda t, b: _compare(t, b, primes, same_label), "id long, other long, score long")
    best = checkpointed(_ranked(met, ["id"], positives).groupBy("id").agg(F.collect_list(F.struct("other", "score")).alias("positives")))

    def in_window(guest: pa.Table, host: pa.Table, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        one, all_ = (t.column("id").to_numpy() for t in (guest, host))
        differs = guest.column("label").to_numpy()[:, None] != host.column("label").to_numpy()
        listed = guest.column("positives").to_pylist()
        for k in range(max(map(len, listed))):
            some = np.array([i for i, p in enumerate(listed) if len(p) > k])
            positive, score = (np.array([listed[i][k][name] for i in some]) for name in ("other", "score"))
            # Percentages of the score, rounded into the window without leaving 64 bits.
            whole, rest = score // 100, score % 100
            low, high = whole * lowest - (-rest * lowest // 100), whole * highest + rest * highest // 100
            own = scores[some]
            a, b = best_columns(own, differs[some] & (own >= low[:, None]) & (own <= high[:, None]), negatives)
            yield _batch(id=one[some][a], positive=positive[a], positive_score=score[a], other=all_[b], score=own[a, b])

    met = map_groups(_meetings(anchors.join(best, "id"), rows, n_anchors, n_rows), ["across", "down"],
                     lambda t, b: _compare(t, b, primes, in_window), "id long, positive long, positive_score long, other long, score long")
    return _ranked(met, ["id", "positive"], negatives).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
