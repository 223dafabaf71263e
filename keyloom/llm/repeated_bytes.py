"""Removal of long byte strings that occur more than once in a corpus.

Every 400-byte window picks an anchor, its smallest short string by hash, so
equal windows pick the same one.  The windows of one anchor form a segment of
text around it.  Segments that meet at equal anchors are compared; all others
can't be repeated.  Equal segments are settled by counting.  The rest are put
in suffix order by a merge sort that compares two suffixes in logarithmic time:
a binary search over prefix hashes finds how far they agree, and the bytes
confirm it.  Neighbours in that order, and in the order of what stands before
the anchor, give the longest repeated string around each anchor.
"""

from __future__ import annotations


from bisect import bisect_left
from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.components import checkpointed, join_by_hash
from keyloom.llm.grouped import map_groups
from keyloom.llm.words import LETTERS, mix, portions, powers

WINDOW, GRAM = 400, 40
PLACE_BITS = np.uint64(28)
#: Segments of one anchor string are dealt into blocks of this size, and every two blocks are sorted together.
BLOCK = 1000


def segments(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For portions of texts: first row, bytes, and rows (text, start in text, length, anchor in segment, anchor hash, start in bytes)."""
    for at, part in portions(texts):
        part = part.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        offsets = bounds - bounds[0]
        if len(data) < WINDOW:
            yield at, data, np.zeros((0, 6), np.int64)
            continue
        up, back = powers(len(data) + 1)
        total = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[data] * up[:-1])])
        grams = mix((total[GRAM:] - total[:-GRAM]) * back[:len(data) - GRAM + 1])
        # The leftmost smallest hash in a window: hash above, place below.
        least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, WINDOW - GRAM + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if wanted > width:
            least = np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])
        anchor = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        owner = np.repeat(np.arange(len(part)), np.diff(offsets))[:len(anchor)]
        starts = np.flatnonzero(np.arange(len(anchor)) + WINDOW <= offsets[owner + 1])
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[starts[1:]] != anchor[starts[:-1]]) | (owner[starts[1:]] != owner[starts[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1
        s0, s1 = starts[first], starts[last] if len(first) else starts
        yield at, data, np.stack([owner[s0], s0 - offsets[owner[s0]], s1 - s0 + WINDOW, anchor[s0] - s0,
                                  grams[anchor[s0]].view(np.int64), s0], axis=1)


def text_segments(docs: DataFrame) -> DataFrame:
    """All segments of (id, version, text) rows: where they are, their anchor's hash (gram) and a 128-bit hash of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, data, found in segments(batch.column(2)):
                view, digest = memoryview(data), xxhash.xxh3_128_digest
                hashes = np.frombuffer(b"".join(digest(view[s:s + n], seed=a) for n, a, s in found[:, [2, 3, 5]].tolist()), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ascontiguousarray(x)) for x in (ids[at + found[:, 0]], versions[at + found[:, 0]], found[:, 1].astype("i4"), found[:, 2].astype("i4"),
                                                                found[:, 3].astype("i4"), found[:, 4], hashes[:, 0], hashes[:, 1])],
                    ["id", "version", "start", "length", "anchor", "gram", "high", "low"])

    return docs.mapInArrow(run, "id long, version long, start int, length int, anchor int, gram long, high long, low long")


class Side:
    """Bytes that lead away from an anchor, with the hashes of all their prefixes."""

    __slots__ = ("data", "hashes")

    def __init__(self, data: bytes):
        self.data = data
        letters = LETTERS[np.frombuffer(data, np.uint8)] * powers(len(data))[0]
        self.hashes = [0, *np.cumsum(letters).tolist()]

    def agrees(self, other: Side) -> int:
        """How many bytes both have in common from the start."""
        low, high = 0, min(len(self.data), len(other.data))
        a, b = self.hashes, other.hashes
        if a[high] == b[high]:
            low = high
        while high - low > 1:
            middle = (low + high) // 2
            if a[middle] == b[middle]:
                low = middle
            else:
                high = middle
        if self.data[:low] != other.data[:low]:  # two strings with one hash
            low = next(i for i, (x, y) in enumerate(zip(self.data, other.data)) if x != y)
        return low

    def compare(self, other: Side) -> int:
        n = self.agrees(other)
        return (self.data[n:n + 1] > other.data[n:n + 1]) - (self.data[n:n + 1] < other.data[n:n + 1])


def repeated_around(found: list[tuple[bytes, int]], window: int = WINDOW) -> list[tuple[int, int]]:
    """For segments (bytes, anchor): the bounds in each that windows shared with another segment cover; (0, 0) if none.

    All windows of a segment hold its anchor, so what they cover is one piece.
    Its left end is the furthest that the segment agrees to the left with
    another that also agrees far enough to the right, and the other way round.
    Groups of segments that agree further and further to the left of one
    another's suffixes are joined from the longest common suffix start down;
    in a group only neighbours in the order of the left sides can be best.
    """
    right = [Side(data[at:]) for data, at in found]
    left = [Side(data[:at][::-1]) for data, at in found]
    by_right = sorted(range(len(found)), key=cmp_to_key(lambda i, j: right[i].compare(right[j])))
    by_left = sorted(range(len(found)), key=cmp_to_key(lambda i, j: left[i].compare(left[j])))
    place = [0] * len(found)
    for k, i in enumerate(by_left):
        place[i] = k
    furthest = [[0, 0] for _ in found]
    group = [[place[i]] for i in by_right]
    of = list(range(len(found)))

    def root(k: int) -> int:
        while of[k] != k:
            of[k] = k = of[of[k]]
        return k

    joins = sorted(((right[a].agrees(right[b]), k) for k, (a, b) in enumerate(zip(by_right, by_right[1:]))), reverse=True)
    for common, k in joins:
        large, small = root(k), root(k + 1)
        if len(group[large]) < len(group[small]):
            large, small = small, large
        of[small] = large
        members = group[large]
        for new in group[small]:
            where = bisect_left(members, new)
            for other in members[max(0, where - 1):where + 1]:
                i, j = by_left[new], by_left[other]
                before = left[i].agrees(left[j])
                if before + common >= window:
                    for x in (i, j):
                        furthest[x] = [max(furthest[x][0], before), max(furthest[x][1], common)]
            members.insert(where, new)
        group[small] = []
    return [(at - before, at + after) if after else (0, 0) for (_, at), (before, after) in zip(found, furthest)]


def _sorted_groups(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    data, anchors = table.column("bytes").to_pylist(), table.column("anchor").to_pylist()
    covered = [x for lo, hi in zip(bounds[:-1], bounds[1:]) for x in repeated_around(list(zip(data[lo:hi], anchors[lo:hi])))]
    ends = np.array(covered, np.int32).reshape(-1, 2)
    yield pa.RecordBatch.from_arrays([*(table.column(c).combine_chunks() for c in ("gram", "high", "low")), pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())],
                                     ["gram", "high", "low", "from", "to"])


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """(id, version, from, to): bytes of the rows (id, version, text) that repeated windows cover, in pieces that may overlap."""
    key = ["gram", "high", "low"]
    kinds = text_segments(docs).groupBy(*key).agg(F.count("*").alias("n"), F.min(F.struct("id", "version", "start", "length", "anchor")).alias("at"))
    kinds = checkpointed(join_by_hash(kinds, kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1"), ["gram"]))
    # Bytes are fetched only where different segments meet, once for each kind.
    asked = (kinds.where("kinds > 1").groupBy("at.id", "at.version")
             .agg(F.collect_list(F.struct(*key, "kinds", "at.start", "at.length", "at.anchor")).alias("asked")))
    cut = (join_by_hash(docs, asked, ["id", "version"]).dropDuplicates(["id", "version"])
           .select(F.encode("text", "UTF-8").alias("data"), F.explode("asked").alias("s"))
           .select("s.gram", "s.high", "s.low", "s.kinds", "s.anchor", F.expr("substring(data, s.start + 1, s.length)").alias("bytes")))
    blocks = F.ceil(F.col("kinds") / BLOCK)
    cut = cut.withColumn("blocks", blocks).withColumn("home", F.pmod("high", "blocks"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                           lambda other: F.least("home", other) * F.col("blocks") + F.greatest("home", other))
    # A block is sorted alone only if there is no other.
    met = cut.withColumn("meeting", F.explode(F.filter(meetings, lambda m: (F.col("blocks") == 1) | (m % (F.col("blocks") + 1) != 0))))
    compared = map_groups(met, ["gram", "meeting"], _sorted_groups, "gram long, high long, low long, from int, to int")
    whole = kinds.where("n > 1").select(*key, F.lit(0).alias("from"), F.col("at.length").alias("to"))
    covered = whole.unionByName(compared.where("to > 0"))
    covered = covered.groupBy(*key).agg(F.min("from").alias("from"), F.max("to").alias("to"))
    return join_by_hash(text_segments(docs), covered, key).select("id", "version", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))


def merged(pieces: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pieces joined where they touch or overlap, from left to right."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(pieces):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, removed (maximal runs as start and end bytes) and kept (what is left, binary) of every row.

    Removed is each byte that a 400-byte string covers which also starts
    anywhere else in the table, in the same text or another.  Null texts count
    as empty.  Repeated rows repeat each other.  Rows without an id take part
    like others and share the id null.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("version"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    pieces = repeated_pieces(rows).groupBy("id", "version").agg(F.collect_set(F.struct("from", "to")).alias("pieces"))
    found = join_by_hash(rows, pieces, ["id", "version"], "left").select("id", "text", "pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for content, found in zip(batch.column(1), batch.column(2).to_pylist()):
                data = content.as_py().encode()
                runs = merged([(p["from"], p["to"]) for p in found or ()])
                edges = [0, *(x for r in runs for x in r), len(data)]
                out.append((len(data), runs, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            sizes, runs, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array([[{"start": a, "end": b} for a, b in r] for r in runs], spans),
                                              pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    result = found.mapInArrow(run, "id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    return result.select(F.nullif("id", F.lit(-(1 << 63))).alias(doc_id), "n_bytes", "removed", "kept")
