"""Subscription revenue: the monthly revenue fact, ARR mart, ARR movement,
price/seat/tier bridge, retention and account segments, plus the nightly
build that writes, tests and publishes the three core tables together.

Everything is expressed as DataFrame transformations. Charges expand into
months with ``sequence``/``explode``; per-key month spines come from each
key's own bounds; window functions only ever partition by an account or
subscription over its months, which bounds every window partition by the
number of months in the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import month_index, month_start, to_date_literal
from meridian.operators.checks import DataTestFailed, assert_key
from meridian.operators.timeseries import expand_months, fill_month_gaps
from meridian.session import run_folder, use_utc
from meridian.sources.tables import Tables
from meridian.sources.versioned import HadoopFS, read_back

DEFAULT_AS_OF = "2024-02-01"
MONEY = "decimal(18,2)"


def by_month(df: DataFrame, month_col: str, spread: str = "charge_id") -> DataFrame:
    """Range-partition by (month, ``spread``) before a partitioned write.

    Each task then writes a few contiguous months (one open file at a time)
    instead of every task writing a file into every month, and a large month
    still spreads over several tasks because ``spread`` splits it.
    """
    return df.repartitionByRange(month_col, spread).sortWithinPartitions(month_col)


def money(col) -> F.Column:
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


# ---------------------------------------------------------------------------
# Monthly recurring revenue fact
# ---------------------------------------------------------------------------

def expand_monthly_revenue(
    charges: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per qualifying recurring charge and active month.

    A charge is active in months m with month(start) <= m < month(end); an open
    end runs up to the month before ``as_of``'s month.
    """
    as_of_month = month_start(F.lit(to_date_literal(as_of)))
    qualifying = charges.filter(
        (F.col("charge_type") == "Recurring")
        & (F.col("subscription_status") != "Draft")
        & F.col("mrr").isNotNull()
        & (F.col("mrr") != 0)
    )
    start = month_start("effective_start_date")
    end = F.coalesce(month_start("effective_end_date"), as_of_month)
    return expand_months(qualifying, start, end, "mrr_month").select(
        "charge_id",
        "subscription_id",
        "subscription_name",
        "account_id",
        "product_name",
        "mrr_month",
        money("mrr").alias("mrr"),
        money(F.col("mrr") * 12).alias("arr"),
        "quantity",
        *keep,
    )


# ---------------------------------------------------------------------------
# ARR mart
# ---------------------------------------------------------------------------

def build_arr_mart(mrr: DataFrame, accounts: DataFrame) -> DataFrame:
    """ARR by month, account, subscription and product with cohort month and age."""
    parents = accounts.select(
        "account_id", F.coalesce("parent_account_id", "account_id").alias("__parent")
    )
    grouped = (
        mrr.withColumn("product", F.lower(F.trim("product_name")))
        .groupBy("mrr_month", "account_id", "subscription_name", "product")
        .agg(F.sum("mrr").alias("mrr"), F.sum("quantity").alias("quantity"))
    )
    # Cohort by aggregation + join (partial aggregation absorbs hot accounts),
    # rather than a window that would sort a hot account's rows in one task.
    cohorts = mrr.groupBy("account_id").agg(F.min("mrr_month").alias("cohort_month"))
    return (
        grouped.join(parents, "account_id", "left")
        .join(cohorts, "account_id", "left")
        .select(
            "mrr_month",
            "account_id",
            F.coalesce("__parent", "account_id").alias("ultimate_parent_id"),
            "subscription_name",
            "product",
            money("mrr").alias("mrr"),
            money(F.col("mrr") * 12).alias("arr"),
            F.col("quantity").cast("long").alias("quantity"),
            "cohort_month",
            (month_index("mrr_month") - month_index("cohort_month")).cast("int").alias("months_since_cohort"),
        )
    )


# ---------------------------------------------------------------------------
# ARR movement
# ---------------------------------------------------------------------------

def parent_month_arr(mart: DataFrame) -> DataFrame:
    return mart.groupBy("ultimate_parent_id", F.col("mrr_month").alias("arr_month")).agg(
        money(F.sum("arr")).alias("arr")
    )


def classify_arr_change(arr: F.Column, previous: F.Column, is_first: F.Column) -> F.Column:
    """New, Churn, Contraction, Expansion, No Impact; first match wins."""
    return (
        F.when(is_first, "New")
        .when((arr == 0) & (previous > 0), "Churn")
        .when((arr > 0) & (arr < previous), "Contraction")
        .when(arr > previous, "Expansion")
        .when(arr == previous, "No Impact")
    )


def revenue_by_parent(mrr: DataFrame, accounts: DataFrame) -> DataFrame:
    """ARR per ultimate parent and month straight from the revenue fact (same sums as the mart)."""
    parents = accounts.select("account_id", F.coalesce("parent_account_id", "account_id").alias("__parent"))
    return (
        mrr.join(parents, "account_id", "left")
        .groupBy(F.coalesce("__parent", "account_id").alias("ultimate_parent_id"), F.col("mrr_month").alias("arr_month"))
        .agg(money(F.sum("arr")).alias("arr"))
    )


def build_arr_movement(mart: DataFrame) -> DataFrame:
    """Month-over-month ARR change per ultimate parent, zero-filled one month past the end."""
    return movement_from_parent_arr(parent_month_arr(mart))


def movement_from_parent_arr(per_month: DataFrame) -> DataFrame:
    filled = fill_month_gaps(per_month, ["ultimate_parent_id"], "arr_month", {"arr": F.lit(0).cast(MONEY)})
    w = Window.partitionBy("ultimate_parent_id").orderBy("arr_month")
    prev = F.lag("arr").over(w)
    return filled.select(
        "ultimate_parent_id",
        "arr_month",
        "arr",
        money(F.coalesce(prev, F.lit(0))).alias("previous_arr"),
        money(F.col("arr") - F.coalesce(prev, F.lit(0))).alias("delta_arr"),
        classify_arr_change(F.col("arr"), F.coalesce(prev, F.lit(0)), prev.isNull()).alias("type_of_arr_change"),
    )


# ---------------------------------------------------------------------------
# ARR bridge: seat, price and tier effects
# ---------------------------------------------------------------------------

def build_arr_bridge(charges: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    monthly = (
        expand_monthly_revenue(charges, as_of, keep=("tier_rank",))
        .groupBy("subscription_name", F.col("mrr_month").alias("arr_month"))
        .agg(
            F.sum("arr").alias("arr"),
            F.sum("quantity").alias("quantity"),
            F.max("tier_rank").alias("tier"),
        )
    )
    filled = fill_month_gaps(
        monthly,
        ["subscription_name"],
        "arr_month",
        {"arr": F.lit(0).cast("decimal(28,2)"), "quantity": F.lit(0).cast("long")},
    )
    w = Window.partitionBy("subscription_name").orderBy("arr_month")
    with_prev = filled.select(
        "*",
        F.lag("arr").over(w).alias("previous_arr"),
        F.lag("quantity").over(w).alias("previous_quantity"),
        F.lag("tier").over(w).alias("previous_tier"),
        F.row_number().over(w).alias("__n"),
    ).filter("__n > 1")

    def per_seat(arr, qty):
        return F.when(qty != 0, arr.cast("decimal(28,2)") / qty.cast("decimal(20,0)"))

    q, pq = F.col("quantity"), F.col("previous_quantity")
    p = per_seat(F.col("arr"), q)
    pp = per_seat(F.col("previous_arr"), pq)
    zero = F.lit(0).cast("decimal(38,6)")
    seat = (
        F.when((q != pq) & (pq > 0), F.coalesce(pp * (q - pq), zero))
        .when((q != pq) & (pq == 0), F.col("arr"))
        .otherwise(zero)
    )
    tier_equal = F.col("tier").eqNullSafe(F.col("previous_tier"))
    price_diff = F.coalesce(q * (p - pp), zero)
    return with_prev.select(
        "subscription_name",
        "arr_month",
        money("arr").alias("arr"),
        money("previous_arr").alias("previous_arr"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("previous_quantity").cast("long").alias("previous_quantity"),
        money(F.round(seat, 2)).alias("seat_change_arr"),
        money(F.round(F.when(tier_equal, price_diff).otherwise(zero), 2)).alias("price_change_arr"),
        money(F.round(F.when(~tier_equal, price_diff).otherwise(zero), 2)).alias("tier_change_arr"),
    )


# ---------------------------------------------------------------------------
# Net and gross retention
# ---------------------------------------------------------------------------

def build_retention(mart: DataFrame, months: int = 12) -> DataFrame:
    """Net and gross ARR retention against the same parent ``months`` earlier."""
    per_month = parent_month_arr(mart)
    last_month = mart.agg(F.max("mrr_month")).scalar()
    base = per_month.filter(F.col("arr") > 0).select(
        "ultimate_parent_id",
        F.add_months("arr_month", months).alias("retention_month"),
        F.col("arr").alias("prior_year_arr"),
    )
    later = per_month.select(
        "ultimate_parent_id", F.col("arr_month").alias("retention_month"), F.col("arr").alias("__later")
    )
    joined = base.filter(F.col("retention_month") <= last_month).join(
        later, ["ultimate_parent_id", "retention_month"], "left"
    )
    net = F.coalesce(F.col("__later"), F.lit(0).cast(MONEY))
    return joined.select(
        "ultimate_parent_id",
        "retention_month",
        money("prior_year_arr").alias("prior_year_arr"),
        money(net).alias("net_retention_arr"),
        money(F.when(net > 0, F.least(net, F.col("prior_year_arr"))).otherwise(F.lit(0))).alias(
            "gross_retention_arr"
        ),
    )


# ---------------------------------------------------------------------------
# Account segments
# ---------------------------------------------------------------------------

ARR_SEGMENTS = [  # upper bound (exclusive), label
    (5000, "Under 5K"),
    (50000, "5K to 50K"),
    (100000, "50K to 100K"),
    (500000, "100K to 500K"),
    (1000000, "500K to 1M"),
]
ARR_SEGMENT_TOP = "1M and above"
RANK_SEGMENTS = [  # rank upper bound (exclusive), label
    (26, "First 25 Customer"),
    (51, "26 - 50 Customer"),
    (101, "51 - 100 Customer"),
    (501, "101 - 500 Customer"),
    (1001, "501 - 1000 Customer"),
    (5001, "1001 - 5000 Customer"),
]
RANK_SEGMENT_TOP = "5000+ Customer"


def _bands(col: F.Column, bands, top: str) -> F.Column:
    expr = None
    for bound, label in bands:
        expr = F.when(col < bound, label) if expr is None else expr.when(col < bound, label)
    return expr.otherwise(top)


def descending_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """SQL RANK() by ``value`` descending over the whole table.

    The distinct values are sorted into ranges. A value's rank is one more than the
    rows of all higher ranges and those with a larger value in its own, so no task
    sorts more than a range.
    """
    counts = df.groupBy(value).agg(F.count("*").alias("__c"))
    ranges = counts.repartitionByRange(F.col(value).desc()).withColumn("__range", F.spark_partition_id()).checkpoint()
    higher = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy("__range").agg(F.sum("__c").alias("__n")).select("__range", F.coalesce(F.sum("__n").over(higher), F.lit(0)).alias("__start"))
    larger = Window.partitionBy("__range").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.col("__start") + F.coalesce(F.sum("__c").over(larger), F.lit(0)) + 1
    ranks = ranges.join(starts, "__range").select(value, rank.cast("int").alias(name))
    return df.join(ranks, value, "left")


def build_account_segments(mart: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    cutoff = F.add_months(month_start(F.lit(to_date_literal(as_of))), -1)
    monthly = (
        mart.filter(F.col("mrr_month") < cutoff)
        .groupBy("ultimate_parent_id", "mrr_month")
        .agg(F.sum("mrr").alias("mrr"))
    )
    latest = monthly.groupBy("ultimate_parent_id").agg(
        F.max_by(F.struct("mrr_month", "mrr"), "mrr_month").alias("__l")
    )
    per_parent = latest.select(
        "ultimate_parent_id",
        F.col("__l.mrr_month").alias("latest_month"),
        money(F.col("__l.mrr") * 12).alias("arr"),
    )
    ranked = descending_rank(per_parent, "arr", "arr_rank")
    return ranked.select(
        "ultimate_parent_id",
        "latest_month",
        "arr",
        "arr_rank",
        _bands(F.col("arr"), ARR_SEGMENTS, ARR_SEGMENT_TOP).alias("arr_segment"),
        _bands(F.col("arr_rank"), RANK_SEGMENTS, RANK_SEGMENT_TOP).alias("rank_segment"),
    )


# ---------------------------------------------------------------------------
# Nightly build: write, test, publish together; resume after a stop
# ---------------------------------------------------------------------------

BUILD_STEPS = (
    ("monthly_recurring_revenue", ["charge_id", "mrr_month"], ["mrr_month"]),
    ("arr_mart", ["mrr_month", "account_id", "subscription_name", "product"], []),
    ("arr_movement", ["ultimate_parent_id", "arr_month"], []),
)


def movement_summary(movement: DataFrame) -> DataFrame:
    return movement.groupBy("arr_month", "type_of_arr_change").agg(
        F.countDistinct("ultimate_parent_id").cast("long").alias("parents"),
        money(F.sum("delta_arr")).alias("delta_arr"),
        money(F.sum("arr")).alias("arr"),
    )


def run_revenue_build(
    spark: SparkSession,
    charges: DataFrame,
    accounts: DataFrame,
    root: str,
    build_id: str,
    as_of: str = DEFAULT_AS_OF,
    stop_after: str | None = None,
) -> DataFrame:
    """Build, test and publish the revenue fact, ARR mart and ARR movement.

    Each step writes into ``root/builds/<build_id>/<step>`` and is tested
    (key unique and not null) before the next step starts. A step whose
    folder is complete and passes its test is reused, so rerunning a stopped
    build resumes at the first unfinished step. After all three pass, the
    build is published with one new pointer file (``root/_CURRENT.*``); a failed
    test leaves the previously published build in place.
    """
    fs = HadoopFS(spark)
    build = f"{root}/builds/{build_id}"
    outputs: dict[str, DataFrame] = {}

    def produce(step: str) -> DataFrame:
        if step == "monthly_recurring_revenue":
            return expand_monthly_revenue(charges, as_of)
        if step == "arr_mart":
            return build_arr_mart(outputs["monthly_recurring_revenue"], accounts)
        return build_arr_movement(outputs["arr_mart"])

    for step, key, partition_by in BUILD_STEPS:
        path = f"{build}/{step}"
        done = fs.exists(f"{path}/_SUCCESS")
        if done:
            stored = spark.read.parquet(path)
            result = stored.select(*produce(step).columns)
        else:
            planned = produce(step)
            writer = (by_month(planned, partition_by[0], key[0]) if partition_by else planned).write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            result = read_back(spark, path, planned)
        assert_key(result, key, step)
        outputs[step] = result
        if stop_after == step:
            raise DataTestFailed(f"build stopped after {step}")
    fs.add_pointer(root, build)
    return movement_summary(outputs["arr_movement"])


# ---------------------------------------------------------------------------
# Registered jobs over a data folder
# ---------------------------------------------------------------------------

def _mart(tables: Tables, as_of: str) -> DataFrame:
    return build_arr_mart(expand_monthly_revenue(tables.charges, as_of), tables.accounts)


def monthly_recurring_revenue(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the monthly revenue fact partitioned by month, test its key, return it."""
    use_utc(spark)
    from meridian.sources.versioned import VersionedTable

    fact = expand_monthly_revenue(Tables(spark, data_dir).charges, as_of)
    table = VersionedTable(spark, run_folder(spark, "monthly_recurring_revenue"))
    version = table.write(by_month(fact, "mrr_month"), partition_by=["mrr_month"])
    written = read_back(spark, table.version_path(version), fact)
    assert_key(written, ["charge_id", "mrr_month"], "monthly_recurring_revenue")
    table.publish(version)
    return written


def arr_mart(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ARR by month, account, subscription and product, with cohort month and age."""
    use_utc(spark)
    return _mart(Tables(spark, data_dir), as_of)


def arr_movement(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Month-over-month ARR change per ultimate parent, classified New, Expansion, Contraction, Churn or No Impact."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return movement_from_parent_arr(revenue_by_parent(expand_monthly_revenue(t.charges, as_of), t.accounts))


def arr_bridge(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each subscription's month-over-month ARR change split into seat, price and tier effects."""
    use_utc(spark)
    return build_arr_bridge(Tables(spark, data_dir).charges, as_of)


def net_gross_retention(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Twelve-month net and gross ARR retention per ultimate parent and month."""
    use_utc(spark)
    return build_retention(_mart(Tables(spark, data_dir), as_of))


def account_arr_segments(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ultimate parents ranked by their latest month's ARR, with ARR and rank bands."""
    use_utc(spark)
    return build_account_segments(_mart(Tables(spark, data_dir), as_of), as_of)


def revenue_build_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Nightly build: revenue fact, ARR mart and ARR movement written, tested and published together; returns movement totals."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    root = run_folder(spark, "revenue_build")
    return run_revenue_build(spark, t.charges, t.accounts, root, build_id=f"as_of={as_of}", as_of=as_of)
