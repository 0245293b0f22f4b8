"""Product usage from installation reports (pings): typed fields, flattened
payloads, monthly counters, smoothing, estimates, coverage and seats.

Payloads are parsed once into variants and flattened level by level with
``explode`` over object members, so there is no Python per-row code. Monthly
counters take each installation's last report of the month; differences run
over an installation and counter's months only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions import json as J
from meridian.functions.calendar import month_start, week_start_sunday
from meridian.operators.relational import running_distinct
from meridian.plans.revenue import arr_mart, expand_monthly_revenue
from meridian.session import run_folder, use_utc
from meridian.sources.tables import Tables

MAX_DEPTH = 5
STAGE_ACTIVITY = ("plan.issues_created", "create.merge_requests_authored", "verify.ci_pipelines_run")
ROUNDING_GUARD = 1e-9
WIDE_COUNTERS = (
    "counts.issues",
    "counts.merge_requests",
    "counts.ci_pipelines",
    "counts.deployments",
    "counts.projects",
    "counts.epics",
)


def version_part(i: int) -> Column:
    """The ``i``-th number of a version such as 16.3.1-ee, null if it isn't a number."""
    part = F.get(F.split("version", r"\."), i)
    return F.when(part.rlike(r"^[0-9]+$"), part.try_cast("int"))


def conformed_pings(pings: DataFrame) -> DataFrame:
    doc = J.parse("stats_payload")

    def count(name: str):
        v = J.integer(J.field(doc, f"$.counts.{name}"))
        return F.when(v >= 0, v)

    return pings.select(
        "ping_id",
        "instance_id",
        "version",
        version_part(0).alias("major_version"),
        version_part(1).alias("minor_version"),
        F.col("version").contains("-pre").alias("is_pre_release"),
        count("issues").alias("issues_count"),
        count("merge_requests").alias("merge_requests_count"),
        count("ci_pipelines").alias("ci_pipelines_count"),
        J.boolean(J.field(doc, "$.settings.ldap_enabled")).alias("ldap_enabled"),
        "recorded_at",
    )


def _entries(value: Column, prefix: Column | None = None) -> Column:
    """Members of an object as an array of path and value."""
    path = (lambda key: F.concat_ws(".", prefix, key)) if prefix is not None else (lambda key: key)
    return F.transform(F.map_entries(J.members(value)), lambda e: F.struct(path(e["key"]).alias("path"), e["value"].alias("value")))


def _leaves(doc: Column, max_depth: int) -> Column:
    """All values of a document that are no objects, down to ``max_depth``, from one pass over it."""
    level = _entries(doc)
    for _ in range(max_depth - 1):
        level = F.flatten(
            F.transform(level, lambda x: F.when(J.members(x["value"]).isNull(), F.array(x)).otherwise(_entries(x["value"], x["path"])))
        )
    return F.filter(level, lambda x: J.members(x["value"]).isNull())


def flatten_payloads(pings: DataFrame, max_depth: int = MAX_DEPTH, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(one row per leaf path with the ``keep`` columns of its ping, pings whose payload is not valid JSON)."""
    parsed = pings.select("ping_id", "instance_id", "recorded_at", *keep, J.parse("stats_payload").alias("doc"))
    invalid = parsed.filter(F.col("doc").isNull()).select("ping_id", "instance_id", "recorded_at")
    rows = parsed.select("ping_id", "instance_id", "recorded_at", *keep, F.inline(_leaves(F.col("doc"), max_depth)).alias("metric_path", "value"))
    as_int = J.integer(F.col("value"))
    timed_out = F.coalesce(as_int == -1, F.lit(False))
    return (
        rows.select(
            "ping_id",
            "instance_id",
            "recorded_at",
            "metric_path",
            F.when(timed_out, F.lit(0).cast("long")).otherwise(as_int).alias("metric_value"),
            J.as_text(F.col("value")).alias("raw_value"),
            timed_out.alias("is_timed_out"),
            *keep,
        ),
        invalid,
    )


def metric_adoption(pings: DataFrame) -> DataFrame:
    """Installations that report each metric, by edition and product version, and between which versions it exists."""
    line, version = ["metric_path", "edition", "is_pre_release"], ["major_version", "minor_version"]
    known = pings.withColumns(
        {"major_version": version_part(0), "minor_version": version_part(1), "is_pre_release": F.col("version").contains("-pre")}
    ).filter("major_version IS NOT NULL AND minor_version IS NOT NULL")
    reported = flatten_payloads(known, keep=["host_id", *line[1:], *version])[0].filter("raw_value IS NOT NULL")
    counted = running_distinct(reported, line, version, ["instance_id", "host_id"], "installations")
    name = F.concat_ws(".", *version)
    whole = Window.partitionBy(*line).orderBy(*version).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counted.withColumns({"first_version": F.first(name).over(whole), "last_version": F.last(name).over(whole)})


def health_feed(pings: DataFrame, mart: DataFrame) -> DataFrame:
    """Each licensed installation's last report of every month, with licence use, activity and the subscription's ARR.

    Every installation of a subscription carries its whole ARR.
    """
    doc = J.parse("stats_payload")

    def activity(path: str) -> Column:
        value = J.integer(J.field(doc, f"$.usage_activity_by_stage_monthly.{path}"))
        return F.when(value >= 0, value)

    keys = ["subscription_name", "instance_id", "host_id"]
    measures = {name.split(".")[1]: activity(name) for name in STAGE_ACTIVITY}
    read = pings.filter("subscription_name IS NOT NULL").select(
        *keys, month_start("recorded_at").alias("report_month"), "recorded_at", "ping_id", "active_user_count", "license_user_count",
        *[value.alias(name) for name, value in measures.items()],
    )
    last = F.max_by(F.struct("ping_id", "active_user_count", "license_user_count", *measures), F.struct("recorded_at", "ping_id"))
    latest = read.groupBy("report_month", *keys).agg(last.alias("last")).select("report_month", *keys, "last.*")
    arr = mart.groupBy("subscription_name", F.col("mrr_month").alias("report_month")).agg(F.sum("arr").alias("arr"))
    used, licensed = F.col("active_user_count"), F.col("license_user_count")
    share = F.when(F.coalesce(licensed, F.lit(0)) == 0, 0.0).otherwise(F.round(used / licensed, 4))
    return latest.join(arr, ["subscription_name", "report_month"], "left").select(
        "report_month", *keys, "ping_id", "active_user_count", "license_user_count", share.alias("license_utilisation"), *measures,
        F.coalesce("arr", F.lit(0)).cast("decimal(18,2)").alias("subscription_arr"),
    )


def valid_counters(flat: DataFrame) -> DataFrame:
    return flat.filter(
        F.col("metric_path").startswith("counts.") & F.col("metric_value").isNotNull() & ~F.col("is_timed_out")
    )


def monthly_counters(flat: DataFrame) -> DataFrame:
    """Per installation, counter and month: the month's last report and its increase."""
    valid = valid_counters(flat).withColumn("ping_month", month_start("recorded_at"))
    last_reports = (
        valid.select("instance_id", "ping_month", "recorded_at", "ping_id")
        .groupBy("instance_id", "ping_month")
        .agg(F.max(F.struct("recorded_at", "ping_id")).alias("__last"))
        .select("instance_id", "ping_month", F.col("__last.ping_id").alias("ping_id"))
    )
    chosen = valid.join(last_reports, ["instance_id", "ping_month", "ping_id"])
    w = Window.partitionBy("instance_id", "metric_path").orderBy("ping_month")
    diff = F.col("metric_value") - F.lag("metric_value").over(w)
    return chosen.select(
        "instance_id",
        "metric_path",
        "ping_month",
        "ping_id",
        F.col("metric_value").alias("all_time_value"),
        F.when(diff < 0, F.lit(0)).otherwise(diff).cast("long").alias("monthly_value"),
    )


def wide_counters(monthly: DataFrame, counters: Sequence[str] = WIDE_COUNTERS) -> DataFrame:
    wide = monthly.groupBy("instance_id", "ping_month").pivot("metric_path", list(counters)).agg(F.first("monthly_value"))
    return wide.select(
        "instance_id", "ping_month", *[F.col(f"`{c}`").cast("long").alias(c.replace(".", "_")) for c in counters]
    )


def smoothed_counters(flat: DataFrame) -> DataFrame:
    """Spread each increase evenly over the days since the previous report, by month.

    Intervals are split by the months they overlap (one or two per interval)
    instead of being exploded into single days.
    """
    valid = valid_counters(flat).withColumn("day", F.to_date("recorded_at"))
    per_day = valid.groupBy("instance_id", "metric_path", "day").agg(
        F.max_by("metric_value", F.struct("recorded_at", "ping_id")).alias("v")
    )
    w = Window.partitionBy("instance_id", "metric_path").orderBy("day")
    intervals = per_day.select(
        "instance_id",
        "metric_path",
        F.lag("day").over(w).alias("d0"),
        F.col("day").alias("d1"),
        F.lag("v").over(w).alias("v0"),
        F.col("v").alias("v1"),
    ).filter(F.col("d0").isNotNull())
    days = F.datediff("d1", "d0")
    rate = F.greatest(F.col("v1") - F.col("v0"), F.lit(0)) / days
    first_day = F.date_add("d0", 1)
    spread = intervals.select(
        "instance_id",
        "metric_path",
        "d1",
        first_day.alias("lo"),
        rate.alias("rate"),
        F.explode(F.sequence(month_start(first_day), month_start("d1"), F.expr("INTERVAL 1 MONTH"))).alias("usage_month"),
    )
    overlap = F.datediff(F.least(F.col("d1"), F.last_day("usage_month")), F.greatest(F.col("lo"), F.col("usage_month"))) + 1
    monthly = spread.groupBy("instance_id", "metric_path", "usage_month").agg(
        F.sum(overlap).alias("covered_days"), F.sum(F.col("rate") * overlap).alias("__sum")
    )
    days_in_month = F.dayofmonth(F.last_day("usage_month"))
    return monthly.select(
        "instance_id",
        "metric_path",
        "usage_month",
        F.col("covered_days").cast("int").alias("covered_days"),
        # The exact value is a ratio of small integers; a tie at .5 rounds up, so floating-point
        # error just below a tie must not round it down.
        F.round(F.col("__sum") * days_in_month / F.col("covered_days") + F.lit(ROUNDING_GUARD), 0)
        .cast("long")
        .alias("estimated_monthly_value"),
    )


def server_seats(charges: DataFrame) -> DataFrame:
    """Revenue rows of self-managed ('Server') products."""
    mrr = expand_monthly_revenue(charges)
    return mrr.filter(F.lower("product_name").contains("server"))


def usage_estimates(monthly: DataFrame, pings: DataFrame, charges: DataFrame) -> DataFrame:
    server = server_seats(charges)
    licensed = server.groupBy(F.col("mrr_month").alias("usage_month")).agg(F.sum("quantity").alias("L"))
    subs = server.select(F.col("mrr_month").alias("usage_month"), "subscription_name").distinct()
    reports = monthly.select("instance_id", F.col("ping_month").alias("usage_month"), "ping_id").distinct()
    reported = (
        reports.join(pings.select("ping_id", "subscription_name", "license_user_count"), "ping_id")
        .filter(F.col("subscription_name").isNotNull())
        .join(subs, ["usage_month", "subscription_name"], "left_semi")
        .groupBy("usage_month")
        .agg(F.sum("license_user_count").alias("R"))
    )
    recorded = (
        monthly.groupBy("metric_path", F.col("ping_month").alias("usage_month"))
        .agg(F.sum("monthly_value").alias("recorded_usage"))
        .filter(F.col("recorded_usage").isNotNull())
    )
    joined = recorded.join(licensed, "usage_month", "left").join(reported, "usage_month", "left")
    L = F.coalesce(F.col("L"), F.lit(0))
    R = F.coalesce(F.col("R"), F.lit(0))
    p = F.when(L == 0, F.lit(0.0)).otherwise(F.least(R / L, F.lit(1.0)))
    rec = F.col("recorded_usage")
    estimate = F.when(F.col("__p") == 0, rec).otherwise(rec + rec * (1 - F.col("__p")) / F.col("__p"))
    return joined.withColumn("__p", p).select(
        "metric_path",
        "usage_month",
        F.col("recorded_usage").cast("long").alias("recorded_usage"),
        F.round("__p", 6).cast("double").alias("coverage"),
        F.round(estimate, 0).cast("long").alias("estimated_usage"),
    )


def weekly_coverage(pings: DataFrame, charges: DataFrame) -> DataFrame:
    active_months = server_seats(charges).select("subscription_name", "mrr_month").distinct()
    first_sunday = F.date_add("mrr_month", (8 - F.dayofweek("mrr_month")) % 7)
    weeks = active_months.select(
        "subscription_name",
        F.explode(F.sequence(first_sunday, F.last_day("mrr_month"), F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    counts = (
        pings.filter(F.col("subscription_name").isNotNull())
        .groupBy("subscription_name", week_start_sunday("recorded_at").alias("week_start"))
        .agg(F.count("*").alias("reports"))
    )
    return weeks.join(counts, ["subscription_name", "week_start"], "left").select(
        "subscription_name",
        "week_start",
        F.coalesce(F.col("reports") > 0, F.lit(False)).alias("reported"),
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
    )


def seat_use(pings: DataFrame) -> DataFrame:
    latest = (
        pings.filter(F.col("subscription_name").isNotNull())
        .groupBy("subscription_name", month_start("recorded_at").alias("report_month"))
        .agg(
            F.max_by(
                F.struct("ping_id", "active_user_count", "license_user_count"), F.struct("recorded_at", "ping_id")
            ).alias("r")
        )
    )
    active, licensed = F.col("r.active_user_count"), F.col("r.license_user_count")
    util = F.when(active.isNull(), F.lit(None)).when(licensed.isNull() | (licensed == 0), F.lit(0.0)).otherwise(
        F.round(active / licensed, 4)
    )
    return latest.select(
        "subscription_name",
        "report_month",
        F.col("r.ping_id").alias("ping_id"),
        active.alias("active_user_count"),
        licensed.alias("license_user_count"),
        util.cast("double").alias("utilisation"),
    )


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------

def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, data_dir).pings


def conform_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed usage report fields: version parts, counters (negatives to null) and settings."""
    return conformed_pings(_pings(spark, data_dir))


def flatten_ping_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf metric of each usage report payload; invalid payloads are reported apart."""
    rows, invalid = flatten_payloads(_pings(spark, data_dir))
    invalid.write.mode("overwrite").parquet(run_folder(spark, "invalid_ping_payloads"))
    return rows


def metric_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each usage metric, edition and version, how many installations report it there and up to there."""
    return metric_adoption(_pings(spark, data_dir))


def customer_health_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feed for customer success: licence use, feature activity and ARR of each licensed installation."""
    return health_feed(_pings(spark, data_dir), arr_mart(spark, data_dir))


def ping_metric_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counter usage per installation from each month's last report."""
    return monthly_counters(flatten_payloads(_pings(spark, data_dir))[0])


def ping_metric_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counter usage per installation, one column per counter."""
    return wide_counters(monthly_counters(flatten_payloads(_pings(spark, data_dir))[0]))


def smooth_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter increases spread evenly over the days between reports, scaled to calendar months."""
    return smoothed_counters(flatten_payloads(_pings(spark, data_dir))[0])


def estimate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counter usage scaled up from the share of licensed seats that reported."""
    pings = _pings(spark, data_dir)
    monthly = monthly_counters(flatten_payloads(pings)[0])
    return usage_estimates(monthly, pings, Tables(spark, data_dir).charges)


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every licensed self-managed subscription and week, whether a usage report arrived."""
    return weekly_coverage(_pings(spark, data_dir), Tables(spark, data_dir).charges)


def seat_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest active against licensed seats per subscription and month."""
    return seat_use(_pings(spark, data_dir))
