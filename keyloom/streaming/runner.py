"""Running a streaming query to the end of its input, and stores fed by streams.

Every streaming job reads its source from the earliest file, keeps its
progress in a checkpoint folder and runs with ``availableNow``: it processes
everything present, then stops.  Starting it again on the same checkpoint
resumes where it stopped.  Sinks are exactly-once: the file sink commits
per batch id, and ``foreachBatch`` stores overwrite the folder of their
batch id, so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from keyloom.session import list_names, path_exists


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` with ``availableNow`` and wait until it has stopped."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def to_topic_folder(df: DataFrame, out: str, checkpoint: str, partition_by=None) -> None:
    """Append a stream to a Parquet topic folder with the exactly-once file sink."""
    w = df.writeStream.format("parquet").option("path", out).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    run_available(w, checkpoint)


def batch_store_writer(path: str, key_cols=None):
    """A ``foreachBatch`` function writing each batch's rows to ``path/batch_id=N``.

    Overwriting that one folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.sortWithinPartitions(*key_cols) if key_cols else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job wrote to ``path``; empty if it had no input and wrote nothing."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_batch_store(spark: SparkSession, path: str, key_cols, value_cols, schema: str) -> DataFrame:
    """Current store contents: per key, the columns written by its last batch.

    A batch writes a key once.  Only keys that several batches wrote are looked
    up by their last batch, so values stay where they are read.
    """
    df = read_written(spark, path, f"{schema}, batch_id long")
    if sum(n.startswith("batch_id=") for n in list_names(spark, path)) > 1:
        again = (df.groupBy(*[F.col(c).alias(f"_{c}") for c in key_cols]).agg(F.max("batch_id").alias("_last"), F.count("*").alias("_n"))
                   .where("_n > 1"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key_cols]
        df = df.join(again, same, "left").where(F.col("_last").isNull() | (F.col("batch_id") == F.col("_last")))
    return df.select(*key_cols, *value_cols)


def open_store(spark: SparkSession, run_dir: str, name: str, key_cols) -> DataFrame:
    """The store ``name`` that a job keeps in its run folder, as it is now.

    Raises if the job has no such store.
    """
    df = spark.read.parquet(f"{run_dir}/stores/{name}")
    values = [c for c in df.columns if c not in (*key_cols, "batch_id")]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "_v.*")
