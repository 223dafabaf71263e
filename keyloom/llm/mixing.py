"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the mixture over the
share it has now.  A document is repeated as often as a Poisson distribution
with that rate says, read off at a uniform number hashed from a seed and the
document, so a run can be repeated and no state is kept between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.components import checkpointed, join_by_hash

#: Larger tables of steps are joined by a shuffle.
MOST_COPIED_BYTES = 8 << 20


def poisson_steps(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where the rest is below what a uniform double can hit.

    Probabilities are carried as logarithms, so large rates don't underflow.
    """
    most = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    start = F.named_struct(F.lit("log"), -rate, F.lit("sum"), F.exp(-rate), F.lit("steps"), F.array(F.exp(-rate)))

    def add(s: Column, k: Column) -> Column:
        log = s["log"] + F.log(rate) - F.log(k.cast("double"))
        total = s["sum"] + F.exp(log)
        return F.named_struct(F.lit("log"), log, F.lit("sum"), total, F.lit("steps"), F.concat(s["steps"], F.array(total)))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, add, lambda s: s["steps"])).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, source: str = "source", text: str = "text", weights: dict[str, float] | None = None,
                 power: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """(source, size, rate): characters of each source and the mean repetitions of its documents.

    Target weights are ``weights`` by source, where a source that isn't listed
    has weight 0, or else each source's size to the ``power``.  The mixture is
    ``epochs`` times as long as the input.  Null is a source of its own; one with
    no text at all has rate ``epochs``.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    sizes = docs.groupBy(name.alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(power))
    else:
        listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.get(F.map_values(F.map_filter(listed, lambda k, v: k == F.col("source"))), F.lit(0)).cast("double"), F.lit(0.0))
    sizes = checkpointed(sizes.withColumn("weight", weight))
    size, weight = sizes.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("weight")))).first()
    if weights is not None and size and not weight:
        raise ValueError("no source of the table has a weight")
    rate = F.lit(epochs) * F.col("weight") / F.lit(weight or 1.0) * F.lit(size or 0.0) / F.col("size")
    return sizes.select("source", "size", F.when(F.col("size") > 0, rate).otherwise(F.lit(float(epochs))).alias("rate"))


def _with_steps(rates: DataFrame) -> DataFrame:
    """The Poisson steps of each source, to be copied to all tasks if they are small enough for that.

    There are few sources as a rule, and then no text has to move to meet its
    source's steps.
    """
    steps = rates.select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps"))
    numbers, names = rates.agg(F.sum(F.col("rate") + 9 * F.sqrt("rate") + 21), F.sum(F.length("source"))).first()
    return F.broadcast(steps) if 8 * (numbers or 0) + 4 * (names or 0) <= MOST_COPIED_BYTES else steps


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: dict[str, float] | None = None, power: float = 0.5, epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """The documents repeated to the rates of ``source_rates``, in random order, with ``copy`` counted from 1.

    Rows with the same id and text are repeated alike; null ids and texts count
    as values.  A column named ``copy`` is replaced.  Rows lie in partitions
    and places that depend on a hash of seed, document and copy only.
    """
    steps = _with_steps(source_rates(docs, source, text, weights, power, epochs))
    drawn = F.xxhash64(F.lit(seed), doc_id, text)
    uniform = F.shiftrightunsigned(drawn, 11).cast("double") / float(1 << 53)
    named = docs.withColumns({"_source": F.coalesce(F.col(source).cast("string"), F.lit("")), "_drawn": drawn, "_uniform": uniform})
    repeats = F.size(F.filter("_steps", lambda p: p <= F.col("_uniform")))
    counted = join_by_hash(named, steps, ["_source"]).withColumn("_n", repeats).where("_n > 0")
    copies = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    placed = copies.withColumn("_place", F.xxhash64(F.lit(seed), "_drawn", "copy"))
    return placed.repartition("_place").sortWithinPartitions("_place").select(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"], "copy")
