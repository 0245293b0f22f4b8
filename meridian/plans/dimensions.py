"""Conformed dimensions and classification rules: account dimension with
surrogate keys and an unknown member, ordered first-match charge rules, and
touchpoint weights unpivoted to one row per attribution model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.calendar import fiscal_quarter_label, fiscal_quarter_number, fiscal_quarter_start, fiscal_year
from meridian.functions.calendar import week_start_sunday
from meridian.session import use_utc
from meridian.sources.tables import Tables

UNKNOWN_KEY = "-1"
MISSING_LABEL = "Missing"
SEGMENT_LABELS = ("SMB", "Mid-Market", "Large", "PubSec")  # canonical segment spellings

# Ordered first-match rules on lower(trim(product_name)): (kind, needle, label).
DELIVERY_RULES = (("contains", "cloud", "SaaS"), ("contains", "server", "Self-Managed"), ("contains", "dedicated", "Dedicated"))
DELIVERY_DEFAULT = "Others"
TIER_RULES = (
    ("contains", "enterprise", "Enterprise"),
    ("contains", "team", "Team"),
    ("contains", "starter", "Starter"),
    ("equals", "trueup", "Trueup"),
)
TIER_DEFAULT = "Add-on"
ARR_BANDS = (  # inclusive upper edge, label; a shared edge belongs to the lower band
    (250, "[01] 0-250"),
    (500, "[02] 250-500"),
    (1000, "[03] 500-1K"),
    (2500, "[04] 1K-2.5K"),
    (5000, "[05] 2.5K-5K"),
    (10000, "[06] 5K-10K"),
    (25000, "[07] 10K-25K"),
    (50000, "[08] 25K-50K"),
    (100000, "[09] 50K-100K"),
    (500000, "[10] 100K-500K"),
    (1000000, "[11] 500K-1M"),
)
ARR_BAND_NEGATIVE = "[00] < 0"
ARR_BAND_TOP = "[12] 1M+"
TOUCH_MODELS = (
    ("first", "first_weight"),
    ("u_shape", "u_weight"),
    ("w_shape", "w_weight"),
    ("full_path", "full_weight"),
    ("custom", "custom_weight"),
)


def first_match(value: Column, rules: Sequence[tuple[str, str, str]], default: str) -> Column:
    """Ordered rules: the first (contains|equals, needle, label) that matches wins."""
    expr = None
    for kind, needle, label in rules:
        cond = value.contains(needle) if kind == "contains" else value == needle
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def band(value: Column) -> Column:
    expr = F.when(value.isNull(), F.lit(None)).when(value < 0, ARR_BAND_NEGATIVE)
    for upper, label in ARR_BANDS:
        expr = expr.when(value <= upper, label)
    return expr.otherwise(ARR_BAND_TOP)


def classify(charges: DataFrame) -> DataFrame:
    name = F.lower(F.trim("product_name"))
    arr = (F.col("mrr") * 12).cast("decimal(18,2)")
    return charges.select(
        "charge_id",
        first_match(name, DELIVERY_RULES, DELIVERY_DEFAULT).alias("delivery"),
        first_match(name, TIER_RULES, TIER_DEFAULT).alias("product_tier"),
        arr.alias("arr"),
        band(arr).alias("arr_band"),
    )


def clean_segment(raw: Column) -> Column:
    trimmed = F.trim(raw)
    norm = F.lower(F.regexp_replace(trimmed, "-", " "))
    expr = F.when(raw.isNull() | (trimmed == ""), MISSING_LABEL)
    for label in SEGMENT_LABELS:
        expr = expr.when(norm == label.lower().replace("-", " "), label)
    return expr.otherwise(trimmed)


def account_dim(accounts: DataFrame) -> DataFrame:
    members = accounts.select(
        F.md5(F.col("account_id").cast("string")).alias("dim_account_sk"),
        "account_id",
        F.trim("account_name").alias("account_name"),
        clean_segment(F.col("sales_segment")).alias("sales_segment"),
        "is_deleted",
        "created_at",
    )
    spark = accounts.sparkSession
    unknown = spark.range(1).select(
        F.md5(F.lit(UNKNOWN_KEY)).alias("dim_account_sk"),
        F.lit(-1).cast("long").alias("account_id"),
        F.lit(MISSING_LABEL).alias("account_name"),
        F.lit(MISSING_LABEL).alias("sales_segment"),
        F.lit(None).cast("boolean").alias("is_deleted"),
        F.lit(None).cast("timestamp").alias("created_at"),
    )
    return members.unionByName(unknown)


def dimension_key(account_id: Column) -> Column:
    """Fact-side key: unknown or null accounts map to the Missing member."""
    return F.md5(F.coalesce(account_id.cast("string"), F.lit(UNKNOWN_KEY)))


def weights_long(touchpoints: DataFrame) -> DataFrame:
    stacked = touchpoints.unpivot(
        "touchpoint_id", [c for _, c in TOUCH_MODELS], "__col", "weight"
    )
    names = F.create_map(*[x for model, col in TOUCH_MODELS for x in (F.lit(col), F.lit(model))])
    return stacked.filter(F.col("weight").isNotNull()).select(
        "touchpoint_id", names[F.col("__col")].alias("model"), F.col("weight").cast("double").alias("weight")
    )


def classify_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery, product tier and ARR band of each charge by ordered first-match rules."""
    use_utc(spark)
    return classify(Tables(spark, data_dir).charges)


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account dimension with hashed surrogate keys, cleaned segments and a 'Missing' member."""
    use_utc(spark)
    return account_dim(Tables(spark, data_dir).accounts)


def touch_weights_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touchpoint attribution weights unpivoted to one row per model."""
    use_utc(spark)
    return weights_long(Tables(spark, data_dir).touchpoints)


QUARTER_DAYS = 90  # a normalised fiscal quarter has 90 days
SNAPSHOT_DAY_AFTER_MONTH_END = 8


def calendar_rows(dates: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest date in ``dates`` (column ``day``)."""
    span = dates.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    d = F.col("date_day")
    q_start = fiscal_quarter_start(d)
    q_end = F.date_sub(F.add_months(q_start, 3), 1)
    days_left = F.datediff(q_end, d)
    return days.select(
        "date_day",
        (F.dayofweek(d) - 1).alias("day_of_week"),
        week_start_sunday(d).alias("first_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        (d == F.last_day(d)).alias("is_month_end"),
        fiscal_year(d).alias("fiscal_year"),
        fiscal_quarter_number(d).alias("fiscal_quarter"),
        fiscal_quarter_label(d).alias("fiscal_quarter_name"),
        q_start.alias("first_day_of_fiscal_quarter"),
        q_end.alias("last_day_of_fiscal_quarter"),
        (F.datediff(d, q_start) + 1).alias("day_of_fiscal_quarter"),
        days_left.alias("days_left_in_fiscal_quarter"),
        (F.lit(QUARTER_DAYS) - days_left).alias("normalised_quarter_day"),
        F.date_add(F.last_day(F.add_months(d, -1)), SNAPSHOT_DAY_AFTER_MONTH_END).alias("prior_month_snapshot_date"),
    )


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar over the span of the charge and event dates, with the February fiscal year."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    dates = (
        t.charges.select(F.col("effective_start_date").alias("day"))
        .unionByName(t.raw_events.select(F.to_date("derived_tstamp").alias("day")))
        .filter(F.col("day").isNotNull())
    )
    return calendar_rows(dates)
