"""Order-dependent computations over the log that stay parallel on hot groups.

A window partitioned only by a key (or by a topic partition) sends the
whole group to one task, and one key or partition may hold a large share
of the log.  These helpers split each group into bounded segments, work
inside a segment with an ordinary window, and carry what a segment needs
from the segments before it through a small per-segment table:

* log segments: (partition, offset // segment) for log-order scans;
* time buckets: (key, ms // bucket) for as-of sums over event time.

The per-segment tables are split once more, into spans of segments, so a key
that is present in every segment of a very large log stays spread out too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per log segment; bounds the rows one window task sorts per group.
LOG_SEGMENT = 1 << 15
# Milliseconds per time bucket for as-of sums.
ASOF_BUCKET_MS = 3_600_000


# Segments or buckets of one key whose carries one task works out.
SPAN = 4096


def _spanned(table: DataFrame, keys, place, out: str, near, whole, far) -> DataFrame:
    """Adds ``out``: what the segments before each one carry over, in two levels.

    ``place`` orders the segments of a key, by its last column inside the others.
    ``near(window)`` is carried inside a span, ``whole`` sums a span up as
    ``_whole`` and ``far(window)`` carries that from span to span.
    """
    *outer, segment = place
    d = table.withColumn("_span", F.floor(F.col(segment) / F.lit(SPAN)))
    part = [*keys, *outer, "_span"]
    before = near(Window.partitionBy(*part).orderBy(segment))
    spans = d.groupBy(*part).agg(whole.alias("_whole"))
    carried = spans.select(*part, far(Window.partitionBy(*keys).orderBy(*outer, "_span")).alias("_far"))
    return d.withColumn("_near", before).join(carried, part, "left").withColumnRenamed("_near", out).drop("_span")


def sums_before(table: DataFrame, keys, place, value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the key's earlier segments, 0 for the first."""
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    found = _spanned(table, keys, place, out, lambda w: F.sum(value).over(earlier(w)), F.sum(value),
                     lambda w: F.sum("_whole").over(earlier(w)))
    return found.withColumn(out, F.coalesce(out, F.lit(0)) + F.coalesce("_far", F.lit(0))).drop("_far")


def last_before(table: DataFrame, keys, place, value: str, out: str) -> DataFrame:
    """Adds ``out``: ``value`` of the key's segment before, null for the first."""
    found = _spanned(table, keys, place, out, lambda w: F.lag(value).over(w), F.max_by(value, place[-1]),
                     lambda w: F.lag("_whole").over(w))
    return found.withColumn(out, F.coalesce(out, "_far")).drop("_far")


def _seg(order: str, segment: int) -> Column:
    return F.floor(F.col(order) / F.lit(segment)).cast("bigint")


def running_max_in_log(df: DataFrame, value: str, out: str, group=("partition",),
                       order: str = "offset", segment: int = LOG_SEGMENT,
                       segment_source: DataFrame | None = None) -> DataFrame:
    """``out`` = max of ``value`` over rows of the same ``group`` up to this ``order``.

    Used for stream time: the largest timestamp a topic partition has seen
    when a record arrives.  ``segment_source`` (default ``df``) supplies the
    per-segment maxima; since a maximum ignores repeated rows, it can be the
    undeduplicated input, read straight from the scan with no extra shuffle
    of ``df``.
    """
    group = list(group)
    d = df.withColumn("_seg", _seg(order, segment))
    w_in = (Window.partitionBy(*group, "_seg").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_run", F.max(value).over(w_in))
    src = (segment_source if segment_source is not None else df).withColumn("_seg", _seg(order, segment))
    seg_max = src.groupBy(*group, "_seg").agg(F.max(value).alias("_smax"))
    w_seg = (Window.partitionBy(*group).orderBy("_seg")
             .rowsBetween(Window.unboundedPreceding, -1))
    base = seg_max.select(*group, "_seg", F.max("_smax").over(w_seg).alias("_base"))
    return (d.join(base, [*group, "_seg"], "left")
             .withColumn(out, F.greatest(F.col("_run"), F.col("_base")))
             .drop("_seg", "_run", "_base"))


def previous_in_log(df: DataFrame, keys, payload, out: str = "prev",
                    segment: int = LOG_SEGMENT) -> DataFrame:
    """Add ``out``: a struct of ``payload`` from the key's previous record in log order.

    Log order is (partition, offset).  ``out`` is null for a key's first
    record; a previous record with null payload fields gives a non-null
    struct with null fields, so "no previous record" stays distinguishable.
    Rows must be unique in (partition, offset).  Only keys with more records
    than ``segment`` are cut into log segments; any other key is one short
    group, so payloads are shuffled once and few are carried over.
    """
    keys = list(keys)
    payload = list(payload)
    # At most one key for every ``segment`` records.
    busy = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > segment).select(*keys, F.lit(True).alias("_busy"))
    d = (df.join(F.broadcast(busy), keys, "left")
           .withColumns({"_part": F.when(F.col("_busy"), F.col("partition")), "_seg": F.when(F.col("_busy"), _seg("offset", segment))}).drop("_busy"))
    part = [*keys, "_part", "_seg"]
    w_in = Window.partitionBy(*part).orderBy("partition", "offset")
    d = d.withColumns({"_p_in": F.lag(F.struct(*payload), 1).over(w_in), "_is_last": F.lead("offset", 1).over(w_in).isNull()})
    # Only segments of busy keys carry something over; no other record is shuffled for it.
    last = d.where(F.col("_is_last") & F.col("_part").isNotNull()).select(*part, F.struct(*payload).alias("_last"))
    prev_seg = last_before(last, keys, ["_part", "_seg"], "_last", "_p_seg").drop("_last")
    return (d.join(prev_seg, part, "left")
             .withColumn(out, F.coalesce(F.col("_p_in"), F.col("_p_seg")))
             .drop("_part", "_seg", "_p_in", "_p_seg", "_is_last"))


def running_count_in_log(df: DataFrame, keys, out: str = "n",
                         segment: int = LOG_SEGMENT, copies: bool = False) -> DataFrame:
    """Add ``out``: the number of the key's records up to and including this one.

    Rows must be unique in (partition, offset), unless ``copies`` says that
    equal rows are one record: these are removed in the shuffle that the count
    needs anyway.
    """
    keys = list(keys)
    d = df.withColumn("_seg", _seg("offset", segment))
    part = [*keys, "partition", "_seg"]
    if copies:
        d = d.repartition(*part).distinct()
    w_in = Window.partitionBy(*part).orderBy("offset")
    d = d.withColumns({"_rn": F.row_number().over(w_in),
                       "_is_last": F.lead(F.col("offset"), 1).over(w_in).isNull()})
    counts = d.where("_is_last").select(*part, F.col("_rn").alias("_c"))
    base = sums_before(counts, keys, ["partition", "_seg"], "_c", "_base").drop("_c")
    return (d.join(base, part, "left")
             .withColumn(out, (F.col("_rn") + F.coalesce(F.col("_base"), F.lit(0))).cast("bigint"))
             .drop("_seg", "_rn", "_base", "_is_last"))


def asof_sums(events: DataFrame, probes: DataFrame, keys, out: str = "total",
              bucket_ms: int = ASOF_BUCKET_MS) -> DataFrame:
    """For each probe row, the sum of event weights of its key at or before its time.

    ``events``: key columns, ``pos`` (epoch ms, bigint), ``w`` (bigint).
    ``probes``: key columns, ``pos`` and any other columns, returned as is.
    Events and probes are dealt out once, by key and time bucket.  Each bucket
    adds the total of the key's earlier buckets, from a per-bucket table, to
    the running sum inside it.
    """
    keys = list(keys)
    probe_cols = [c for c in probes.columns if c not in keys and c != "pos"]
    asked = probes.select(*keys, "pos", F.lit(0).cast("bigint").alias("w"), F.struct(*probe_cols).alias("_probe"))
    told = events.select(*keys, "pos", F.col("w").cast("bigint").alias("w"), F.lit(None).cast(asked.schema["_probe"].dataType).alias("_probe"))
    bucket = F.floor(F.col("pos") / F.lit(bucket_ms)).cast("bigint")
    rows = told.unionByName(asked).repartition(*keys, bucket).withColumn("_b", bucket)
    # Buckets holding only probes still need the total of the buckets before them.
    # Totals read the same columns as the running sums, so both share one shuffle.
    totals = rows.groupBy(*keys, "_b").agg(F.sum(F.when(F.col("_probe").isNull(), F.col("w")).otherwise(0)).alias("_bt"))
    base = sums_before(totals, keys, ["_b"], "_bt", "_base").drop("_bt")
    w_in = (Window.partitionBy(*keys, "_b").orderBy("pos")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = (rows.withColumn("_in", F.sum("w").over(w_in))
                  .where(F.col("_probe").isNotNull()))
    return (within.join(base, [*keys, "_b"], "left")
                  .select(*keys, "pos", "_probe.*",
                          (F.col("_in") + F.coalesce(F.col("_base"), F.lit(0)))
                          .cast("bigint").alias(out)))
