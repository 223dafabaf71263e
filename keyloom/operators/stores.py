"""Materialized stores: named result tables that lookups open and read.

A store lies under its name in a run folder.  Each time it is written it gets a
new version, which readers see when it is complete; the versions before stay
until the folder's owner removes them.  Files hold ranges of the key and a Bloom
filter of it, so a lookup reads few row groups.  Stores fed by a stream are
updated per micro-batch in ``keyloom.streaming``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from keyloom.session import list_names, move_folder


def store_path(run_dir: str, name: str) -> str:
    return f"{run_dir}/stores/{name}"


def _versions(spark: SparkSession, run_dir: str, name: str) -> list[str]:
    return sorted(n for n in list_names(spark, store_path(run_dir, name)) if n.startswith("version-"))


def has_store(spark: SparkSession, run_dir: str, name: str) -> bool:
    return bool(_versions(spark, run_dir, name))


def materialize(df: DataFrame, run_dir: str, name: str, sort_by: list[str]) -> None:
    """Writes ``df`` as the newest version of the store ``name``, in ranges of the columns ``sort_by``."""
    spark = df.sparkSession
    unfinished = f"{run_dir}/unfinished/{uuid.uuid4().hex}"
    (df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by).write
       .option(f"parquet.bloom.filter.enabled#{sort_by[0]}", "true").parquet(unfinished))
    move_folder(spark, unfinished, f"{store_path(run_dir, name)}/version-{len(_versions(spark, run_dir, name)):06d}")


def read_store(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """The newest version of a store; raises if there is none."""
    versions = _versions(spark, run_dir, name)
    if not versions:
        raise FileNotFoundError(f"no store {name} in {run_dir}")
    return spark.read.parquet(f"{store_path(run_dir, name)}/{versions[-1]}")
