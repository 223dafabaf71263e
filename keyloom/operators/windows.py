"""Record-defined sliding windows with inclusive ends and late-data rules.

Windows per key, for size D milliseconds:

* a record at ``t`` defines a left window ``[t-D, t]`` and a right window
  ``[t+1, t+1+D]``; both ends are inclusive;
* only windows that take at least one record of the key exist, and equal
  windows of a key are one window.

Late data.  A record's stream time is the largest timestamp its topic
partition has seen up to its offset; with grace ``g`` its threshold is
``u = stream_time - g``.  A window ending at ``e`` is open at a record when
``e >= u``.  It exists only if open at one of its defining records (records
at ``e``, or at ``e - D - 1`` for whom it is the right window) and it takes
only records at which it is open.  Without a lateness rule every record is
taken and every defined window exists.

Plan.  Records are dealt out once, by (key, time bucket); each bucket also
receives copies of the records within ``D + 1`` ms of its edges, so every
frame a home row needs lies inside its group.  There they are summed per
(key, ms), so one key contributes at most one row per millisecond.  Counts are range
frames over the group; late records are subtracted through a running sum
of +1 at ``t`` and -1 at ``min(u, t + D + 1)``, which counts, for a window
ending at ``e``, the late records it contains but may not take.  A group
holds at most ``bucket + 2(D + 1)`` distinct positions whatever the data
size, so a hot key spreads over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.times import from_millis, to_millis
from keyloom.operators.ordered import asof_sums, running_max_in_log
from keyloom.session import shuffle_partitions

ITEM_FIELDS = ("partition", "offset", "value")
# Equal updates that one row stands for until they are written out.
EQUAL_ROWS = 1 << 14


def default_bucket(size_ms: int) -> int:
    """Bucket width for a window size: ten window spans, so the copied edge
    rows add about a fifth to the rows shuffled."""
    return 10 * (size_ms + 1)


def window_input_filter(key: str = "key") -> Column:
    """Records that window jobs keep: a non-null key and value."""
    return F.col(key).isNotNull() & F.col("value").isNotNull()


def annotate_records(records: DataFrame, grace_ms: int | None, key: str = "key",
                     raw: DataFrame | None = None) -> DataFrame:
    """Window input from deduplicated topic records.

    Keeps records with a non-null key and value, adds ``t`` (epoch ms) and,
    when ``grace_ms`` is given, ``u`` = stream time - grace, where stream
    time runs over the kept records of the record's topic partition in
    offset order.  ``raw``, the same records before deduplication, lets the
    per-segment maxima come straight from the scan.
    """
    recs = records.where(window_input_filter(key)).withColumn("t", to_millis("ts"))
    if grace_ms is None:
        return recs
    src = None
    if raw is not None:
        src = raw.where(window_input_filter(key)).select("partition", "offset", to_millis("ts").alias("t"))
    recs = running_max_in_log(recs, "t", "stream_ms", group=("partition",), segment_source=src)
    return recs.withColumn("u", F.col("stream_ms") - F.lit(grace_ms))


def _groups(anchor: Column, size_ms: int, bucket_ms: int) -> Column:
    h = F.floor(anchor / F.lit(bucket_ms)).cast("bigint")
    reach = size_ms + 1
    return F.filter(F.array(
        h,
        F.when(anchor >= (h + 1) * bucket_ms - reach, h + 1),
        F.when(anchor < h * bucket_ms + reach, h - 1),
    ), lambda g: g.isNotNull())


def _windows_by_end(recs: DataFrame, size_ms: int, bucket_ms: int, key: str) -> DataFrame:
    """Every window with its records, when none is late, in order of its end within a key's bucket.

    Each record marks two ends, its own time and that of the window after it.
    Neighbouring rows then share nearly all records, so that files keep their
    texts in little room.
    """
    after = F.col("t") + F.lit(size_ms + 1)
    groups = F.array_distinct(F.array(*[F.floor(x / F.lit(bucket_ms)) for x in (F.col("t"), after)]))
    dealt = recs.select(F.col(key).alias("key"), "t", *ITEM_FIELDS, F.explode(groups).alias("grp")).repartition("key", "grp")
    item = F.struct(*ITEM_FIELDS)
    marks = F.array(F.struct(F.col("t").alias("end_ms"), item.alias("item")), F.struct(after.alias("end_ms"), F.when(F.lit(False), item).alias("item")))
    ends = dealt.select("key", "grp", F.inline(marks)).groupBy("key", "grp", "end_ms").agg(F.collect_list("item").alias("items"))
    frame = Window.partitionBy("key", "grp").orderBy("end_ms").rangeBetween(-size_ms, 0)
    return (ends.withColumn("items", F.flatten(F.collect_list("items").over(frame)))
                .where((F.floor(F.col("end_ms") / F.lit(bucket_ms)) == F.col("grp")) & (F.size("items") > 0))
                .select("key", (F.col("end_ms") - size_ms).alias("start_ms"), "end_ms", F.size("items").cast("bigint").alias("count"), F.sort_array("items").alias("items")))


def window_table(recs: DataFrame, size_ms: int, lateness: bool = False,
                 with_items: bool = False, bucket_ms: int | None = None,
                 key: str = "key") -> DataFrame:
    """All windows of each key: ``key, start_ms, end_ms, count[, items]``.

    ``recs`` holds ``key``, ``t`` and, with ``lateness``, ``u``.  With
    ``with_items`` it also needs ``partition``, ``offset``, ``value`` and
    ``items`` lists the records each window takes, sorted in log order.
    """
    D = int(size_ms)
    B = max(int(bucket_ms or default_bucket(D)), D + 1)
    if with_items and not lateness:
        return _windows_by_end(recs, D, B, key)
    columns = [F.col(key).alias("key"), F.col("t")]
    if lateness:
        columns.append(F.col("u"))
    if with_items:
        columns += [F.col(c) for c in ITEM_FIELDS]
    # One shuffle serves the sums per millisecond and the frames over them.
    dealt = recs.select(*columns, F.explode(_groups(F.col("t"), D, B)).alias("grp")).repartition("key", "grp")
    # Each record gives a point row at t and, when late, an event row at
    # min(u, t + D + 1) that ends its exclusion.
    fields = {"pos": F.col("t"), "cnt": F.lit(1).cast("bigint")}
    if lateness:
        fields["u"] = F.col("u")
        fields["delta"] = F.when(F.col("u") > F.col("t"), 1).otherwise(0).cast("bigint")
    if with_items:
        fields["item"] = F.struct(*[F.col(c) for c in ITEM_FIELDS], F.col("u"))
    if lateness:
        end = dict(fields)
        end.update({"pos": F.least(F.col("u"), F.col("t") + F.lit(D + 1)), "cnt": F.lit(0).cast("bigint"),
                    "u": F.lit(None).cast("bigint"), "delta": F.lit(-1).cast("bigint")})
        if with_items:
            end["item"] = F.lit(None).cast(recs.select(fields["item"].alias("i")).schema["i"].dataType)
        events = [F.struct(*[v.alias(k) for k, v in fields.items()]),
                  F.when(F.col("u") > F.col("t"), F.struct(*[v.alias(k) for k, v in end.items()]))]
        rows = dealt.select("key", "grp", F.inline(F.filter(F.array(*events), lambda e: e.isNotNull())))
    else:
        rows = dealt.select("key", "grp", *[v.alias(k) for k, v in fields.items()])
    aggs = [F.sum("cnt").alias("cnt")]
    if lateness:
        aggs += [F.min("u").alias("min_u"), F.sum("delta").alias("delta")]
    if with_items:
        aggs.append(F.collect_list("item").alias("items"))
    pts = rows.groupBy("key", "grp", "pos").agg(*aggs)

    w = Window.partitionBy("key", "grp").orderBy("pos")
    # Differences of running sums: a frame with two moving ends would be summed
    # anew for every row.
    until = lambda end: F.coalesce(F.sum("cnt").over(w.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
    frames = {
        "cnt_l": until(0) - until(-D - 1),
        "cnt_r": until(D + 1) - until(0),
        "next_here": F.sum("cnt").over(w.rangeBetween(D + 1, D + 1)),
    }
    if lateness:
        frames["corr_l"] = F.sum("delta").over(w.rangeBetween(Window.unboundedPreceding, 0))
        frames["corr_r"] = F.sum("delta").over(w.rangeBetween(Window.unboundedPreceding, D + 1))
        frames["prev_min_u"] = F.min("min_u").over(w.rangeBetween(-D - 1, -D - 1))
    if with_items:
        frames["items_l"] = F.flatten(F.collect_list("items").over(w.rangeBetween(-D, 0)))
        frames["items_r"] = F.flatten(F.collect_list("items").over(w.rangeBetween(1, D + 1)))
    pts = (pts.withColumns(frames)
              .where((F.col("cnt") > 0) & (F.floor(F.col("pos") / F.lit(B)) == F.col("grp"))))

    pos = F.col("pos")
    end_l, end_r = pos, pos + F.lit(D + 1)
    if lateness:
        count_l = F.col("cnt_l") - F.col("corr_l")
        count_r = F.col("cnt_r") - F.col("corr_r")
        open_l = (F.col("min_u") <= end_l) | F.coalesce(F.col("prev_min_u") <= end_l, F.lit(False))
        open_r = F.col("min_u") <= end_r
    else:
        count_l, count_r = F.col("cnt_l"), F.col("cnt_r")
        open_l = open_r = F.lit(True)
    exists_l = open_l & (count_l > 0)
    # A right window equal to the left window of a record at pos + D + 1 is
    # produced there, once.
    exists_r = open_r & (count_r > 0) & F.coalesce(F.col("next_here") == 0, F.lit(True))

    def win(start, end, count, items_col, exists):
        fields = [start.alias("start_ms"), end.alias("end_ms"), count.cast("bigint").alias("count")]
        if with_items:
            fields.append(F.sort_array(F.filter(items_col, lambda it: it["u"] <= end)).alias("items"))
        return F.when(exists, F.struct(*fields))

    wins = F.array(win(pos - F.lit(D), end_l, count_l, "items_l", exists_l),
                   win(pos + F.lit(1), end_r, count_r, "items_r", exists_r))
    return pts.select("key", F.inline(F.filter(wins, lambda x: x.isNotNull())))


def with_bounds(windows: DataFrame, key_name: str = "key") -> DataFrame:
    """Timestamps for the millisecond bounds, keeping any extra columns."""
    extra = [c for c in windows.columns if c not in ("key", "start_ms", "end_ms")]
    return windows.select(F.col("key").alias(key_name),
                          from_millis("start_ms").alias("window_start"),
                          from_millis("end_ms").alias("window_end"), *extra)


def sliding_counts(records: DataFrame, size_ms: int, grace_ms: int | None = None,
                   bucket_ms: int | None = None, raw: DataFrame | None = None) -> DataFrame:
    """Count records per key and sliding window, with an optional grace period."""
    recs = annotate_records(records, grace_ms, raw=raw)
    wins = window_table(recs, size_ms, lateness=grace_ms is not None, bucket_ms=bucket_ms)
    return with_bounds(wins)


def sliding_windows(records: DataFrame, size_ms: int, bucket_ms: int | None = None) -> DataFrame:
    """The windows each key's records define: key, window_start, window_end."""
    return sliding_counts(records, size_ms, None, bucket_ms).drop("count")


def joined_values(items: str) -> Column:
    """The values of a window's items as one text, built in one go: its cost grows with its length."""
    return F.array_join(F.col(items)["value"], "")


def sliding_fold(records: DataFrame, size_ms: int, init: str = "", grace_ms: int | None = None,
                 bucket_ms: int | None = None) -> DataFrame:
    """Per key and window, ``init`` followed by the taken values in log order.

    This is the append fold from an initial value; with ``init=''`` it is
    also the reduction that seeds with the first value and concatenates.
    """
    recs = annotate_records(records, grace_ms)
    wins = window_table(recs, size_ms, lateness=grace_ms is not None, with_items=True,
                        bucket_ms=bucket_ms)
    folded = wins.select("key", "start_ms", "end_ms",
                         F.concat(F.lit(init), joined_values("items")).alias("value"))
    return with_bounds(folded)


def fold_windows(records: DataFrame, size_ms: int, init: Column, step, finish=None, grace_ms: int | None = None,
                 bucket_ms: int | None = None) -> DataFrame:
    """Per key and window, the taken records folded by the caller's own function.

    ``step(state, item)`` gives the next state from the state and a record with
    the fields partition, offset and value; ``init`` is the first state and
    ``finish(state)``, if given, makes the result.  Records come in log order.
    """
    recs = annotate_records(records, grace_ms)
    wins = window_table(recs, size_ms, lateness=grace_ms is not None, with_items=True, bucket_ms=bucket_ms)
    folded = F.aggregate("items", init, step, finish) if finish else F.aggregate("items", init, step)
    return with_bounds(wins.select("key", "start_ms", "end_ms", folded.alias("value")))


def fold_updates(records: DataFrame, size_ms: int, grace_ms: int | None = None,
                 bucket_ms: int | None = None) -> DataFrame:
    """Every window update of the concatenating reduction.

    Per record and each window that takes it: the concatenation of the
    values the window took up to that record, in log order.  A window
    taking n records emits n rows, its n prefixes.
    """
    recs = annotate_records(records, grace_ms)
    wins = window_table(recs, size_ms, lateness=grace_ms is not None, with_items=True,
                        bucket_ms=bucket_ms)
    vals = F.transform(F.col("items"), lambda it: it["value"])
    prefixes = F.transform(F.sequence(F.lit(1), F.size("items")),
                           lambda n: F.array_join(F.slice(vals, 1, n), ""))
    out = wins.select("key", "start_ms", "end_ms", F.explode(prefixes).alias("value"))
    return with_bounds(out)


def repeated_counts(runs: DataFrame) -> DataFrame:
    """(key, count text) for each count from ``first`` to ``last`` of each run: key, first, last.

    Equal rows of a key are added up before they are written out, so only
    sums are shuffled, and blocks of equal rows lie side by side, which files
    keep in next to no room.  A key with many updates is dealt out in blocks.
    """
    edges = F.array(F.struct(F.col("first").alias("n"), F.lit(1).cast("bigint").alias("d")),
                    F.struct((F.col("last") + 1).alias("n"), F.lit(-1).cast("bigint").alias("d")))
    steps = runs.select("key", F.inline(edges)).groupBy("key", "n").agg(F.sum("d").alias("d"))
    # One row per key and count at which its number of runs changes.
    order = Window.partitionBy("key").orderBy("n")
    levels = steps.select("key", "n", (F.lead("n").over(order) - 1).alias("to"), F.sum("d").over(order).alias("times")).where(F.col("times") > 0)
    counts = levels.select("key", "times", F.explode(F.sequence("n", "to")).alias("n"))
    blocks = counts.select("key", F.col("n").cast("string").alias("value"), "times",
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("times") - 1, F.lit(EQUAL_ROWS).cast("bigint"))).alias("from"))
    # The number is given, as blocks are far smaller than the rows they stand for.
    dealt = blocks.repartition(shuffle_partitions(runs.sparkSession), "key", "value", "from").sortWithinPartitions("key", "value")
    copies = F.sequence(F.lit(1).cast("bigint"), F.least(F.col("times") - F.col("from"), F.lit(EQUAL_ROWS)))
    return dealt.select("key", "value", F.explode(copies).alias("_copy")).select("key", "value")


def count_updates(windows: DataFrame, key_name: str = "key") -> DataFrame:
    """Window-free count updates: per record a window takes, the plain key and
    the window's count up to that record, as decimal text.

    A window that takes n records is updated to 1, 2, ..., n.
    """
    return repeated_counts(windows.select(F.col(key_name).alias("key"), F.lit(1).cast("bigint").alias("first"), F.col("count").alias("last")))


def late_records(recs: DataFrame, windows_ms: DataFrame, size_ms: int) -> DataFrame:
    """Records that arrived too late for their own left window.

    ``recs`` come from ``annotate_records`` with a grace; ``windows_ms`` is
    the matching ``window_table``.  A late record (``t < u``) is dropped when
    no existing window of its key ends in ``[u, t + D]``: those are exactly
    the windows that contain it and are open at it.  Each late record asks
    two as-of questions (window ends up to ``t + D`` and up to ``u - 1``);
    the report columns ride along with the questions, so no join back to
    the records is needed.
    """
    D = int(size_ms)
    late = recs.where(F.col("u") > F.col("t"))
    ends = windows_ms.select("key", F.col("end_ms").alias("pos"), F.lit(1).cast("bigint").alias("w"))
    asks = F.array(F.struct((F.col("t") + F.lit(D)).alias("pos"), F.lit(1).alias("sign")),
                   F.struct((F.col("u") - F.lit(1)).alias("pos"), F.lit(-1).alias("sign")))
    probes = late.select("key", "partition", "offset", "ts", "stream_ms", "t", "u", F.inline(asks))
    sums = asof_sums(ends, probes, ["key"], out="n")
    per = (sums.groupBy("partition", "offset", "key", "ts", "stream_ms", "t", "u")
               .agg(F.sum(F.col("sign") * F.col("n")).alias("takers")))
    return per.select("partition", "offset", "key", "ts",
                      from_millis("stream_ms").alias("stream_time"),
                      (F.col("stream_ms") - F.col("t")).alias("lateness_ms"),
                      ((F.col("u") > F.col("t") + F.lit(D)) | (F.col("takers") <= 0)).alias("dropped"))
