"""Data-quality jobs over built tables: declared constraints, volume tests,
golden rows, source freshness, load reconciliation and a rule scorecard.

Each check is a single aggregate (or anti-join) per table; nothing is
collected except the handful of summary numbers a freshness report needs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import instant
from meridian.operators.checks import Rule, run_rules
from meridian.session import use_utc
from meridian.sources.tables import SCHEMAS, Tables, read_table, table_path

DEFAULT_RULES = (
    Rule("not_null_accounts_account_id", "accounts", "not_null", ["account_id"]),
    Rule("unique_accounts_account_id", "accounts", "unique", ["account_id"]),
    Rule(
        "unique_charges_subscription_id_subscription_version_charge_number",
        "charges",
        "unique",
        ["subscription_id", "subscription_version", "charge_number"],
    ),
    Rule(
        "accepted_values_charges_subscription_status",
        "charges",
        "accepted_values",
        ["subscription_status"],
        values=("Active", "Cancelled", "Expired", "Draft"),
    ),
    Rule(
        "relationships_charges_account_id",
        "charges",
        "relationship",
        ["account_id"],
        parent_table="accounts",
        parent_column="account_id",
    ),
    Rule(
        "accepted_values_tickets_priority",
        "tickets",
        "accepted_values",
        ["priority"],
        values=("low", "normal", "high", "urgent"),
    ),
    Rule("expression_charges_quantity_not_negative", "charges", "expression", predicate="quantity >= 0"),
)

FRESHNESS_COLUMNS = {
    "raw_events": "collector_tstamp",
    "pings": "uploaded_at",
    "charges": "updated_at",
    "accounts": "updated_at",
}
WARN_HOURS = 24
ERROR_HOURS = 36


def volume_failures(df: DataFrame, ts_col: str, min_rows: int = 1000, n: float = 3.0) -> DataFrame:
    """Weekdays under ``min_rows`` (zero-filled) and months above mean + n sd."""
    daily = df.groupBy(F.to_date(ts_col).alias("day")).agg(F.count("*").alias("rows"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day")).filter(~F.dayofweek("day").isin(1, 7))
    day_fail = (
        calendar.join(daily, "day", "left")
        .select("day", F.coalesce("rows", F.lit(0)).alias("rows"))
        .filter(F.col("rows") < min_rows)
        .select(
            F.lit("daily_minimum").alias("check_name"),
            F.col("day").alias("period_start"),
            F.col("rows").cast("long").alias("observed_rows"),
            F.lit(float(min_rows)).alias("threshold"),
        )
    )
    monthly = daily.groupBy(F.trunc("day", "month").alias("month")).agg(F.sum("rows").alias("rows"))
    everything = Window.partitionBy()
    limit = F.avg("rows").over(everything) + F.lit(n) * F.stddev_samp("rows").over(everything)
    month_fail = (
        monthly.withColumn("__limit", limit)
        .filter(F.col("rows") > F.col("__limit"))
        .select(
            F.lit("monthly_outlier").alias("check_name"),
            F.col("month").alias("period_start"),
            F.col("rows").cast("long").alias("observed_rows"),
            F.round("__limit", 2).cast("double").alias("threshold"),
        )
    )
    return day_fail.unionByName(month_fail)


def missing_golden_rows(table: DataFrame, golden: DataFrame) -> DataFrame:
    """Golden rows with no equal row in ``table`` (nulls match nulls)."""
    cols = golden.columns
    t = table.select(*[F.col(c).alias(f"__t_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"__t_{c}"))
        cond = eq if cond is None else cond & eq
    return golden.join(t, cond, "left_anti")


def freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime,
    required: Mapping[str, Sequence[str]] | None = None,
    fresh_cols: Mapping[str, str] = FRESHNESS_COLUMNS,
) -> DataFrame:
    """One row per table: missing required columns, newest load, age and status."""
    parts = []
    for table, ts_col in fresh_cols.items():
        stored = spark.read.parquet(table_path(data_dir, table))
        present = {c.lower() for c in stored.columns}
        wanted = required.get(table, ()) if required else [f.name for f in SCHEMAS[table].fields]
        missing = sorted(c for c in wanted if c.lower() not in present)
        newest = stored.agg(F.max(ts_col).alias("newest_at")) if ts_col.lower() in present else spark.range(1).select(
            F.lit(None).cast("timestamp").alias("newest_at")
        )
        parts.append(
            newest.select(
                F.lit(table).alias("table_name"),
                F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
                "newest_at",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.floor((F.unix_micros(instant(as_of)) - F.unix_micros("newest_at")) / 3_600_000_000).cast("long")
    status = (
        F.when((F.size("missing_columns") > 0) | (F.col("age_hours") > ERROR_HOURS) | F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") > WARN_HOURS, "warn")
        .otherwise("pass")
    )
    return out.withColumn("age_hours", age).withColumn("status", status)


def reconcile(source: DataFrame, target: DataFrame, date_col: str) -> DataFrame:
    s = source.groupBy(F.col(date_col).alias("count_date")).agg(F.count("*").alias("source_rows"))
    t = target.groupBy(F.col(date_col).alias("count_date")).agg(F.count("*").alias("target_rows"))
    j = s.join(t, "count_date", "full")
    src, tgt = F.coalesce("source_rows", F.lit(0)), F.coalesce("target_rows", F.lit(0))
    return j.select(
        "count_date",
        src.cast("long").alias("source_rows"),
        tgt.cast("long").alias("target_rows"),
        (tgt - src).cast("long").alias("difference"),
        (tgt == src).alias("matches"),
    )


def scorecard(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    email = F.col("email")
    rules = [
        ("account_has_segment", accounts, F.lit(True), F.trim(F.col("sales_segment")) != "", 90.0),
        ("account_has_country", accounts, F.lit(True), F.col("billing_country").isNotNull(), 95.0),
        ("contact_has_email", contacts, F.lit(True), email.contains("@"), 95.0),
        ("contact_email_clean", contacts, email.isNotNull(), email == F.lower(F.trim(email)), 80.0),
    ]
    parts = []
    for name, df, scope, passed, threshold in rules:
        parts.append(
            df.filter(scope).agg(
                F.lit(name).alias("rule_name"),
                F.count("*").alias("checked_rows"),
                F.count_if(F.coalesce(passed, F.lit(False))).alias("passed_rows"),
                F.lit(threshold).alias("threshold"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pct = F.round(F.col("passed_rows") * 100.0 / F.col("checked_rows"), 2)
    return out.select(
        "rule_name",
        "checked_rows",
        "passed_rows",
        F.when(F.col("checked_rows") > 0, pct).cast("double").alias("pass_pct"),
        "threshold",
        F.coalesce(pct > F.col("threshold"), F.lit(False)).alias("passed"),
    )


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------

def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared data tests on accounts, charges and tickets."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return run_rules({"accounts": t.accounts, "charges": t.charges, "tickets": t.tickets}, DEFAULT_RULES)


def check_volume(spark: SparkSession, data_dir: str, min_rows: int = 1000, n: float = 3.0) -> DataFrame:
    """Weekdays under the minimum row count and months above mean plus n standard deviations."""
    use_utc(spark)
    return volume_failures(read_table(spark, data_dir, "raw_events"), "collector_tstamp", min_rows, n)


def check_source_freshness(spark: SparkSession, data_dir: str, as_of: str = "2024-02-01T00:00:00") -> DataFrame:
    """Missing columns, newest load and freshness status of each source table."""
    use_utc(spark)
    return freshness(spark, data_dir, dt.datetime.fromisoformat(as_of))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass percentage of each data-quality rule against its threshold."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return scorecard(t.accounts, t.contacts)
