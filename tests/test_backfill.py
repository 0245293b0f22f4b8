"""A backfill copies all rows above the target's greatest key, however far apart their keys lie."""

from __future__ import annotations

from pyspark.sql import functions as F

from meridian.sources import incremental


def test_gaps_between_keys_cost_no_writes(spark, tmp_path):
    target = str(tmp_path / "copy")
    source = spark.range(1000).select((F.col("id") + F.floor(F.col("id") / 10) * 10**12).alias("id"))
    source.filter("id < 5").write.parquet(target)
    job = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("backfill", "test")
    try:
        found = incremental.backfill_by_range(spark, source, target, "id", 3)
        assert len(job.getJobIdsForGroup("backfill")) < 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r.id for r in found.collect()) == sorted(r.id for r in source.collect())
    assert incremental.backfill_by_range(spark, source, target, "id", 7).count() == 1000
