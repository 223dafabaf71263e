"""Near-duplicate documents by MinHash sketches, with exact confirmation.

A document's words give a set of five-word shingles.  The set is sketched by
throwing its elements into bins in rounds: first each round gives every element
a random bin, later rounds fill one bin each, and a bin keeps the first (then
smallest) value it gets.  Every bin fills, mostly within a few rounds, and two
sketches agree in about the share of bins that the sets have in common.

Documents that agree in a band of bins are candidates.  To stay linear in large
groups of copies, a first pass confirms only each document's best candidates
and joins the confirmed ones into components.  A second pass looks for
candidates that are still in different components.  Those components meet block
by block, and every set outside the largest one is compared with all others.
Tasks hand on which components belong together, never the pairs.  Confirming
compares the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.components import checkpointed, connected_components, join_by_hash
from keyloom.llm.grouped import map_groups
from keyloom.llm.words import BASE, find_words, mix, portions

SHINGLE_WORDS = 5
ROWS, BANDS = 5, 40   # a pair at a similarity of 0.75 shares no band with a chance of 2e-5
BINS = ROWS * BANDS
#: Sketches of a pair at 0.75 agree in fewer bins with a chance of about 1e-3, at 0.8 of 1e-6.
LEAST_AGREEING = int(0.65 * BINS)
#: Members of a bucket that are compared with each other in one go.
BLOCK = 1024
#: Shingles that a block of whole sets holds, unless a single set has more.
BLOCK_SHINGLES = 1 << 20
UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For portions of texts: first row, number of texts, and distinct shingles as sorted (text, hash) arrays.

    A text of fewer than five words has its whole word sequence as one shingle.
    """
    for at, part in portions(texts):
        words = find_words(part, lower=True)
        first, h = words.runs(SHINGLE_WORDS)
        owner = words.text[first]
        for n in range(1, SHINGLE_WORDS):
            short = np.flatnonzero(words.counts() == n)
            place, hashed = words.runs(n)
            mine = np.isin(words.text[place], short)
            owner, h = np.concatenate([owner, words.text[place[mine]]]), np.concatenate([h, hashed[mine]])
        order = np.lexsort((h, owner))
        owner, h = owner[order], h[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
        yield at, len(part), owner[new], h[new]


def sketch(owner: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """One byte per bin for each of n sets given as (owner, shingle) arrays; empty sets give zeros."""
    bins = np.full((n, BINS), UNSET)
    flat, size = bins.reshape(-1), np.uint64(BINS)
    some = np.zeros(n, bool)
    some[owner] = True
    seeds = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * BASE)
    for turn in range(2 * BINS):
        if not len(owner):
            break
        h = mix(shingles ^ seeds[turn])
        place = ((h >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64) if turn < BINS else np.int64(turn - BINS)
        value = (np.uint64(turn) << np.uint64(32)) | (mix(h) >> np.uint64(32))
        np.minimum.at(flat, owner * BINS + place, value)
        open_sets = (bins == UNSET).any(axis=1)
        still = open_sets[owner]
        owner, shingles = owner[still], shingles[still]
    codes = (mix(bins) & np.uint64(255)).astype(np.uint8)
    codes[~some] = 0
    return codes


def _lists(owner: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype("i4"))


def sketch_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """id, n_shingles, a 128-bit digest of the set (low, high) and its sketch (codes), for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n, owner, h in shingle_sets(batch.column(1)):
                low, high = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                np.add.at(low, owner, mix(h))
                np.add.at(high, owner, mix(h * BASE + np.uint64(1)))
                codes = pa.Array.from_buffers(pa.binary(BINS), n, [None, pa.py_buffer(sketch(owner, h, n).tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(np.bincount(owner, minlength=n)), pa.array(low.view("i8")),
                     pa.array(high.view("i8")), codes.cast(pa.binary())], ["id", "n_shingles", "low", "high", "codes"])

    return (docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "id long, n_shingles long, low long, high long, codes binary"))


def shingles_of(docs: DataFrame) -> DataFrame:
    """id and the distinct shingles of text, as a list of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n, owner, h in shingle_sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.ListArray.from_arrays(_lists(owner, n), pa.array(h.view("i8")))], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _in_buckets(sets: DataFrame) -> DataFrame:
    """A row of each set for every band of its sketch, with the bucket it falls into."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda b: F.xxhash64(b, F.substring("codes", b * ROWS + 1, F.lit(ROWS))))
    return sets.select("*", F.explode(bands).alias("bucket")).drop("codes")


def bucket_members(sets: DataFrame) -> DataFrame:
    """The sets (id, codes) by bucket, for buckets that hold several.

    A large bucket is dealt into blocks.  So that links between blocks are
    found, one hub of the bucket visits every block.
    """
    rows = _in_buckets(sets)
    mixed = (rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("id"), "id")).alias("hub"))
             .where("n > 1").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), F.col("hub.id").alias("hub")))
    rows = join_by_hash(rows, mixed, ["bucket"]).withColumn("visits", (F.col("blocks") > 1) & (F.col("id") == F.col("hub")))
    home = F.pmod(F.xxhash64("id"), F.col("blocks").cast("long")).cast("int")
    rows = (rows.withColumn("home", home)
            .withColumn("block", F.explode(F.when(F.col("visits"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("home"))))
            .select("bucket", "block", "id", (F.col("block") == F.col("home")).alias("home"), (F.col("blocks") > 1).alias("large")))
    return join_by_hash(rows, sets.select("id", "codes"), ["id"])


def _best_pairs(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each set of a bucket, its best candidate and the one that most of the bucket agrees with."""
    column = lambda name: table.column(name).to_numpy()
    ids, home, large = column("id"), column("home"), column("large")
    codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint8).reshape(-1, BINS)
    left, right, agreeing, hub = [], [], [], []

    def add(a, b, agree, is_hub):
        left.append(ids[a]), right.append(ids[b]), agreeing.append(agree), hub.append(np.full(len(a), is_hub))

    sizes = np.diff(bounds)
    a = bounds[:-1][sizes == 2]
    agree = (codes[a] == codes[a + 1]).sum(axis=1)
    found = agree >= LEAST_AGREEING
    # Each names the other: a set's only candidate may itself prefer a third one.
    add(a[found], a[found] + 1, agree[found], False)
    add(a[found] + 1, a[found], agree[found], False)
    # Other blocks may hold a candidate: the set stays in play by naming itself.
    alone = np.concatenate([a[~found], a[~found] + 1, bounds[:-1][sizes == 1]])
    alone = alone[large[alone]]
    add(alone, alone, np.zeros(len(alone), np.int16), False)
    for lo, hi in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2]):
        at_home = np.flatnonzero(home[lo:hi])
        if not len(at_home):
            continue
        agree = _agreeing(codes[lo:hi][at_home], codes[lo:hi])
        agree[(agree < LEAST_AGREEING) | (at_home[:, None] == np.arange(hi - lo))] = 0
        if large[lo]:
            alone = at_home[~agree.any(axis=1)] + lo
            add(alone, alone, np.zeros(len(alone), np.int16), False)
        if not agree.any():
            continue
        for best, is_hub in ((agree.argmax(axis=1), False), (np.full(len(agree), (agree > 0).sum(axis=0).argmax()), True)):
            some = np.flatnonzero(agree[np.arange(len(agree)), best])
            add(at_home[some] + lo, best[some] + lo, agree[some, best[some]], is_hub)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right, [a.astype("i4") for a in agreeing], hub)],
                                     ["a", "b", "agree", "hub"])


def _agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many bins all sketches of two lists agree."""
    rows = max(1, (1 << 23) // (BINS * len(right)))
    return np.concatenate([(left[i:i + rows, None] == right[None]).sum(axis=2, dtype=np.int16) for i in range(0, len(left), rows)])


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b), a <= b, of each set with its best candidates.

    A pair of a set with itself stands for a set that may find candidates in
    other blocks.
    """
    pairs = map_groups(bucket_members(sets), ["bucket", "block"], _best_pairs, "a long, b long, agree int, hub boolean")
    best = lambda is_hub: F.max(F.when(F.col("hub") == is_hub, F.struct("agree", "b")))
    pairs = (pairs.groupBy("a").agg(F.array(best(True), best(False)).alias("best"))
             .select("a", F.explode("best").alias("best")).select("a", "best.b").where("b is not null"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _meetings(rows: DataFrame, group: str) -> DataFrame:
    """Deals the sets (id, part, weight) of each group into meetings, for groups that hold several parts.

    Sets outside a group's largest part are guests, all sets are hosts.  Both
    are dealt into blocks of a weight of about 1, and every block of guests
    meets every block of hosts, so a meeting is bounded however large the group.
    """
    parts = rows.groupBy(group, "part").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    sizes = (parts.groupBy(group).agg(F.count("*").alias("parts"), F.max(F.struct("n", "part", "weight")).alias("main"), F.sum("weight").alias("whole"))
             .where("parts > 1").select(group, F.col("main.part").alias("main"), F.ceil("whole").alias("hosts"),
                                        F.greatest(F.ceil(F.col("whole") - F.col("main.weight")), F.lit(1)).alias("guests")))
    rows = join_by_hash(rows.drop("weight"), sizes, [group])
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    as_guest = F.when(F.col("part") != F.col("main"), F.transform(every("hosts"), lambda h: F.struct(
        (place("guests") * F.col("hosts") + h).alias("meeting"), F.lit(True).alias("guest"))))
    as_host = F.transform(every("guests"), lambda g: F.struct((g * F.col("hosts") + place("hosts")).alias("meeting"), F.lit(False).alias("guest")))
    return rows.select(group, "id", "part", F.inline(F.concat(F.coalesce(as_guest, F.array().cast("array<struct<meeting:bigint,guest:boolean>>")), as_host)))


def _joined_parts(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """The smallest part that links between the members a and b lead to, for each part that they join to another."""
    names, place = np.unique(part, return_inverse=True)
    a, b, least = place[a], place[b], np.arange(len(names))
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            break
    some = np.flatnonzero(least != np.arange(len(names)))
    return pa.RecordBatch.from_arrays([pa.array(names[some]), pa.array(names[least[some]])], ["part", "least"])


def _similar_sketches(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    part, guest = (table.column(c).to_numpy() for c in ("part", "guest"))
    codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint8).reshape(-1, BINS)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        guests, hosts = lo + np.flatnonzero(guest[lo:hi]), lo + np.flatnonzero(~guest[lo:hi])
        if len(guests) and len(hosts):
            a, b = np.nonzero((_agreeing(codes[guests], codes[hosts]) >= LEAST_AGREEING) & (part[guests, None] != part[hosts]))
            yield _joined_parts(part[lo:hi], guests[a] - lo, hosts[b] - lo)


def _similar_sets(table: pa.Table, bounds: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Compares each guest's whole set with those of all hosts at once, by a list of the hosts that have each shingle."""
    part, guest = (table.column(c).to_numpy() for c in ("part", "guest"))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        lists = table.column("shingles").slice(lo, hi - lo).combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        sizes = np.diff(lists.offsets.to_numpy())
        shingles, first = lists.flatten().to_numpy(), np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(hi - lo), sizes)
        hosted = np.flatnonzero(~guest[lo:hi][owner])
        hosted = hosted[np.argsort(shingles[hosted])]
        sorted_, owner = shingles[hosted], owner[hosted]
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for g in np.flatnonzero(guest[lo:hi]):
            own = shingles[first[g]:first[g] + sizes[g]]
            from_, to = np.searchsorted(sorted_, own), np.searchsorted(sorted_, own, "right")
            n = to - from_
            shared = np.bincount(owner[np.repeat(from_ - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=hi - lo)
            linked = np.flatnonzero((shared > 0) & (100 * shared >= percent * (sizes + sizes[g] - shared)) & (part[lo:hi] != part[lo + g]))
            left.append(np.full(len(linked), g)), right.append(linked)
        yield _joined_parts(part[lo:hi], np.concatenate(left), np.concatenate(right))


def joined_parts(sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs of parts (part, least) that links between the sets (id, codes, n_shingles, part) join, enough to connect all.

    Sketches first show which parts may belong together; the whole sets of
    those parts are then compared.
    """
    weighed = lambda weight: F.greatest(F.lit(1 / BLOCK), weight).alias("weight")
    members = join_by_hash(_meetings(_in_buckets(sets).select("bucket", "id", "part", weighed(F.lit(0.0))), "bucket"), sets.select("id", "codes"), ["id"])
    maybe = map_groups(members, ["bucket", "meeting"], _similar_sketches, "part long, least long").distinct()
    clusters = connected_components(maybe).select(F.col("node").alias("part"), F.col("component").alias("cluster"))
    near = join_by_hash(sets.select("id", "part", weighed(F.col("n_shingles") / BLOCK_SHINGLES)), clusters, ["part"])
    members = join_by_hash(_meetings(near, "cluster"), shingles, ["id"])
    return map_groups(members, ["cluster", "meeting"], lambda t, b: _similar_sets(t, b, percent), "part long, least long").distinct()


def confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets have at least ``percent`` of their union in common."""
    side = lambda name: shingles.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = join_by_hash(join_by_hash(pairs, side("a"), ["a"]), side("b"), ["b"])
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Two documents are linked if their sets of five-word shingles (A-Z folded)
    share at least ``percent`` of their union; component_id is the smallest id
    that links lead to, the own one included.  Null and empty texts have no
    shingles and link with nothing, nor do rows without an id.  Rows that share
    an id belong together.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sketched = checkpointed(sketch_documents(docs, "id", "text"))
    # Equal sets are one set from here on, named by the smallest id.
    sets = (sketched.where("n_shingles > 0 and id is not null").groupBy("low", "high")
            .agg(F.min("id").alias("set_id"), F.first("codes").alias("codes"), F.first("n_shingles").alias("size")))
    sets = checkpointed(sets)
    unjoined = sets.select(F.col("set_id").alias("id"), "codes", F.col("size").alias("n_shingles"))
    first = checkpointed(candidate_pairs(unjoined.drop("n_shingles")))
    wanted = first.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    shingles = checkpointed(shingles_of(join_by_hash(docs, wanted, ["id"]).select("id", "text")))
    links = checkpointed(confirmed(first.where("a != b"), shingles, percent))
    parts = connected_components(links)
    joined = (join_by_hash(unjoined, parts.withColumnRenamed("node", "id"), ["id"], "left")
              .select("id", "codes", "n_shingles", F.coalesce("component", "id").alias("part")))
    # Only sets that had a candidate in the first pass can have one in the second.
    joined = checkpointed(join_by_hash(joined, wanted, ["id"]))
    more = joined_parts(joined, shingles, percent)
    parts = connected_components(links.union(more))
    named = join_by_hash(sketched.select("id", "n_shingles", "low", "high"), sets.select("low", "high", "set_id"), ["low", "high"], "left")
    named = named.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id")))
    found = join_by_hash(named, parts.select(F.col("node").alias("set_id"), "component"), ["set_id"], "left")
    return found.select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "set_id", "id").alias("component_id"))
