from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.plans import revenue
from meridian.plans.sql import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", ["monthly_recurring_revenue", "arr_mart", "arr_movement"])
def test_matches_reference_sql(spark, small, job):
    df = getattr(revenue, job)(spark, small)
    assert_same_rows(df, small, reference_sql(job))


def test_movement_deltas_sum_to_final_arr(spark, small):
    mv = revenue.arr_movement(spark, small)
    per_parent = mv.groupBy("ultimate_parent_id").agg(
        F.sum("delta_arr").alias("d"), F.count_if(F.col("type_of_arr_change") == "New").alias("new")
    )
    assert per_parent.filter("d <> 0 OR new <> 1").count() == 0


def test_build_resumes_after_stop(spark, small, tmp_path):
    from meridian.operators.checks import DataTestFailed
    from meridian.sources.tables import Tables

    t = Tables(spark, small)
    root = str(tmp_path / "build")
    with pytest.raises(DataTestFailed):
        revenue.run_revenue_build(spark, t.charges, t.accounts, root, "b1", stop_after="arr_mart")
    resumed = revenue.run_revenue_build(spark, t.charges, t.accounts, root, "b1")
    fresh = revenue.run_revenue_build(spark, t.charges, t.accounts, str(tmp_path / "other"), "b1")
    assert sorted(resumed.collect()) == sorted(fresh.collect())


def test_ranks_over_several_ranges_equal_a_plain_rank(spark):
    values = [None, None, *[i * 37 % 101 for i in range(300)]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = revenue.descending_rank(df, "v", "r").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = {r.id: r.r for r in ranked if r.v is not None}
    assert found == {i: 1 + sum(w is not None and w > v for w in values) for i, v in enumerate(values) if v is not None}
