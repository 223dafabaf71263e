"""Stores are opened by later jobs, keep versions, and take new batches in."""

import pytest

from keyloom.operators import stores
from keyloom.plans import reports
from keyloom.session import new_run_dir


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_new_version_replaces_the_store(spark):
    run = new_run_dir(spark, "test_stores")
    for n in (5, 3):
        stores.materialize(spark.range(n), run, "numbers", sort_by=["id"])
        assert stores.read_store(spark, run, "numbers").count() == n


@pytest.mark.parametrize("split", ["batch_id % 3 = 0", "batch_id < (select percentile(batch_id, 0.5) from updates)"])
def test_batches_fold_into_a_snapshot(spark, odd_dir, tmp_path, split):
    run, part = new_run_dir(spark, "test_stores"), f"{tmp_path}/part"
    spark.read.parquet(f"{odd_dir}/window_updates.parquet").createOrReplaceTempView("updates")
    spark.sql(f"select * from updates where {split}").write.parquet(f"{part}/window_updates.parquet")
    first = rows(reports.window_store_compaction(spark, part, run))
    assert first == rows(reports.window_store_compaction(spark, part, run))
    assert first != rows(reports.window_store_compaction(spark, odd_dir, run)) == rows(reports.window_store_compaction(spark, odd_dir))
