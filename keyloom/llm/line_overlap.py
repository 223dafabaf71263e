"""Line deduplication by runs of lines that an earlier document has.

A run is a few neighbouring lines with just enough words to count as a block.
Each is hashed as a whole, and its lines go from every document but the first
that has it.  A longer block is made up of such runs, so it goes whole even if
parts of it stand in different documents first, in any order and however often.
A document has at most two runs a line.  ``patience_align`` pairs the lines of
two given documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.components import join_by_hash
from keyloom.llm.quality import without_lines

#: Blocks of fewer words, such as a lone "All rights reserved.", stay.
LEAST_WORDS = 10
BLANKS = " \t\n\v\f\r"


def ordered_anchors(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest list of pairs that rises in both places, from pairs that rise in the first."""
    ends: list[int] = []
    tops: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(ends, b)
        ends[k:k + 1], tops[k:k + 1] = [b], [i]
        before.append(tops[k - 1] if k else -1)
    found, i = [], tops[-1] if tops else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def patience_align(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of places with equal items, rising in both lists."""
    aligned, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            aligned.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            aligned.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = ordered_anchors([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        if anchors:
            aligned += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(aligned)


def block_runs(words: list[int], least_words: int) -> list[tuple[int, int]]:
    """The shortest runs (first, last) of enough words that start or end at each line.

    Any longer run of lines is made up of the ones inside it.
    """
    ends = [0, *accumulate(words)]
    found = set()
    for k in range(len(words)):
        if (last := bisect_left(ends, ends[k] + least_words)) < len(ends):
            found.add((k, max(last - 1, k)))
        if ends[k + 1] >= least_words:
            found.add((min(bisect_right(ends, ends[k + 1] - least_words) - 1, k), k))
    return sorted(found)


def document_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per distinct run: doc (id and hash of the text), a 128-bit hash, and the positions of its lines.

    Lines without a word are skipped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, version, content in zip(*(c.to_pylist() for c in batch.columns)):
                lines = [(i, line) for i, l in enumerate(content.split("\n")) if (line := l.strip(BLANKS))]
                places: dict[int, set[int]] = {}
                for first, last in block_runs([len(line.split()) for _, line in lines], least_words):
                    part = lines[first:last + 1]
                    h = xxhash.xxh3_128_intdigest("\n".join(line for _, line in part).encode())
                    places.setdefault(h, set()).update(i for i, _ in part)
                rows += [(doc, version, (h >> 64) - (1 << 63), (h & ((1 << 64) - 1)) - (1 << 63), sorted(at)) for h, at in places.items()]
                if len(rows) > 20_000:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

    kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())]
    names = ["id", "version", "high", "low", "places"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return (docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
            .where("id is not null and text is not null")
            .mapInArrow(run, "id long, version long, high long, low long, places array<int>"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines to remove from later documents: doc_id, version (hash of the text) and removed_lines (positions from 0).

    Documents come in the order of their ids.  Repeated rows count as one
    document and share an entry.  Rows without an id or text have none.
    """
    runs = document_runs(docs, doc_id, text, least_words)
    first = (runs.groupBy("high", "low").agg(F.min(F.struct("id", "version")).alias("first"), F.max(F.struct("id", "version")).alias("last"))
             .where("first != last").select("high", "low", "first"))
    later = join_by_hash(runs, first, ["high", "low"]).where("id != first.id or version != first.version")
    return (later.groupBy("id", "version").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("removed_lines"))
            .withColumnRenamed("id", doc_id))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without the lines of ``repeated_lines``, with ``removed_lines`` (null if none)."""
    found = repeated_lines(docs, doc_id, text, least_words).withColumnRenamed("version", "_version")
    rows = docs.drop("removed_lines").withColumn("_version", F.xxhash64(text))
    joined = join_by_hash(rows, found, [doc_id, "_version"], "left").withColumn(text, without_lines(F.col(text), F.col("removed_lines")))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"], "removed_lines")
