"""Sales planning: daily pacing against targets, attainment by any cut,
account-by-year summaries, coverage curves, peer scorecards and a
propensity-to-expand model.

Targets are an input (a planning table); everything else derives from the
opportunity snapshots, charges and accounts. Curve fitting runs per segment
in ``applyInPandas`` on pre-aggregated points, and the propensity model is a
Spark ML pipeline, so neither pulls fact rows to the driver.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.calendar import fiscal_quarter_label, fiscal_quarter_start, fiscal_year, month_start, week_start_sunday
from meridian.plans.revenue import expand_monthly_revenue
from meridian.plans.sales import CLOSED_STAGES, is_open, latest_snapshots
from meridian.plans.subscriptions import renewals_due
from meridian.session import use_utc
from meridian.sources.tables import Tables

# The per-segment fit runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MONEY = "decimal(18,2)"
COVERAGE_MIN_GAP = 5000  # below this remaining gap the coverage ratio is not meaningful
COVERAGE_CAP = 6.0
CURVE_DEGREE = 4
PEER_FLOOR_PERCENTILE = 0.10


def won_deals(snaps: DataFrame) -> DataFrame:
    return latest_snapshots(snaps).filter(F.col("stage_name") == "Closed Won")


# ---------------------------------------------------------------------------
# Pacing
# ---------------------------------------------------------------------------

def pace(targets: DataFrame, snaps: DataFrame) -> DataFrame:
    """Daily targets (monthly target / days in month) and actuals with week, month and quarter to date."""
    days = targets.select(
        "sales_segment",
        "target",
        F.explode(F.sequence(F.col("month"), F.last_day("month"))).alias("day"),
    ).withColumn("daily_target", F.col("target") / F.dayofmonth(F.last_day("day")))
    actual = won_deals(snaps).groupBy("sales_segment", F.col("close_date").alias("day")).agg(
        F.sum("net_arr").alias("daily_actual")
    )
    daily = days.join(actual, ["sales_segment", "day"], "left").select(
        "sales_segment", "day", "daily_target", F.coalesce("daily_actual", F.lit(0)).alias("daily_actual")
    )

    def to_date(period: Column, name: str) -> list[Column]:
        w = Window.partitionBy("sales_segment", period).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        return [
            F.round(F.sum("daily_target").over(w), 2).cast(MONEY).alias(f"{name}_target"),
            F.sum("daily_actual").over(w).cast(MONEY).alias(f"{name}_actual"),
        ]

    return daily.select(
        "sales_segment",
        "day",
        F.round("daily_target", 2).cast(MONEY).alias("daily_target"),
        F.col("daily_actual").cast(MONEY).alias("daily_actual"),
        *to_date(week_start_sunday("day"), "wtd"),
        *to_date(month_start("day"), "mtd"),
        *to_date(fiscal_quarter_start("day"), "qtd"),
    )


# ---------------------------------------------------------------------------
# Attainment by cut
# ---------------------------------------------------------------------------

def attainment(snaps: DataFrame, contacts: DataFrame, targets: DataFrame) -> DataFrame:
    """Quarterly actuals against targets, by segment and in total (a rollup)."""
    latest = latest_snapshots(snaps).withColumn("fiscal_quarter", fiscal_quarter_label("close_date"))
    closed = latest.filter(F.col("stage_name").isin(*CLOSED_STAGES))
    won = F.col("stage_name") == "Closed Won"
    new_order = F.col("order_type").startswith("1.") | F.col("order_type").startswith("2.")
    actuals = closed.rollup("fiscal_quarter", "sales_segment").agg(
        F.count_if(won & new_order).alias("new_customers"),
        F.sum(F.when(won, F.col("net_arr"))).cast(MONEY).alias("won_net_arr"),
        F.round(F.count_if(won) / F.count("*"), 4).alias("win_rate"),
        F.grouping("sales_segment").alias("__total"),
    )
    leads = (
        contacts.filter(F.col("source") == "crm_lead")
        .groupBy(fiscal_quarter_label("updated_at").alias("fiscal_quarter"))
        .agg(F.count("*").alias("qualified_leads"))
    )
    # Open pipeline closing within three quarters, as the latest snapshot up to each quarter's start shows it.
    dates = snaps.select("snapshot_date").distinct()
    this_quarter = fiscal_quarter_start("snapshot_date")
    next_start = F.when(this_quarter == F.col("snapshot_date"), this_quarter).otherwise(F.add_months(this_quarter, 3))
    views = dates.groupBy(next_start.alias("__q")).agg(F.max("snapshot_date").alias("snapshot_date"))
    forward = (
        snaps.distinct().join(views, "snapshot_date").filter(is_open(F.col("stage_name")))
        .filter((F.col("close_date") >= F.col("__q")) & (F.col("close_date") < F.add_months("__q", 9)))
        .withColumn("fiscal_quarter", fiscal_quarter_label("__q"))
        .rollup("fiscal_quarter", "sales_segment")
        .agg(F.sum("net_arr").cast(MONEY).alias("forward_pipeline"), F.grouping("sales_segment").alias("__ft"))
        .select(F.col("fiscal_quarter").alias("__fq"), F.col("sales_segment").alias("__fs"), "__ft", "forward_pipeline")
    )
    t = targets.groupBy(fiscal_quarter_label("month").alias("fiscal_quarter"), "sales_segment").agg(
        F.sum("target").alias("target")
    )
    t_total = t.groupBy("fiscal_quarter").agg(F.sum("target").alias("__tt"))
    out = (
        actuals.filter(F.col("fiscal_quarter").isNotNull())
        .join(t, ["fiscal_quarter", "sales_segment"], "left")
        .join(t_total, "fiscal_quarter", "left")
        .join(leads, "fiscal_quarter", "left")
        .join(
            forward,
            (F.col("fiscal_quarter") == F.col("__fq")) & F.col("sales_segment").eqNullSafe(F.col("__fs")) & (F.col("__total") == F.col("__ft")),
            "left",
        )
    )
    target = F.when(F.col("__total") == 1, F.col("__tt")).otherwise(F.col("target"))
    return out.select(
        "fiscal_quarter",
        F.when(F.col("__total") == 1, F.lit("Total")).otherwise(F.col("sales_segment")).alias("sales_segment"),
        "new_customers",
        F.coalesce("qualified_leads", F.lit(0)).alias("qualified_leads"),
        "won_net_arr",
        F.col("win_rate").cast("double").alias("win_rate"),
        F.coalesce("forward_pipeline", F.lit(0)).cast(MONEY).alias("forward_pipeline"),
        target.cast(MONEY).alias("target"),
        F.when(target != 0, F.round(F.col("won_net_arr") / target, 4)).cast("double").alias("attainment"),
    )


# ---------------------------------------------------------------------------
# Account by fiscal year
# ---------------------------------------------------------------------------

def account_years(accounts: DataFrame, charges: DataFrame, snaps: DataFrame) -> DataFrame:
    """Renewable ARR, bookings and open pipeline per ultimate parent and fiscal year."""
    parent = accounts.select("account_id", F.coalesce("parent_account_id", "account_id").alias("ultimate_parent_id"))
    sub_account = charges.select("subscription_name", "account_id").distinct()
    renewable = (
        renewals_due(charges)
        .join(sub_account, "subscription_name")
        .groupBy("account_id", "fiscal_year")
        .agg(F.sum("arr_up_for_renewal").alias("renewable_arr"))
    )
    latest = latest_snapshots(snaps).withColumn("fiscal_year", fiscal_year("close_date"))
    bookings = latest.filter(F.col("stage_name") == "Closed Won").groupBy("account_id", "fiscal_year").agg(
        F.sum("net_arr").alias("bookings_net_arr"), F.count("*").alias("won_deals")
    )
    pipeline = latest.filter(is_open(F.col("stage_name"))).groupBy("account_id", "fiscal_year").agg(
        F.sum("net_arr").alias("open_pipeline_net_arr")
    )
    keys = ["account_id", "fiscal_year"]
    facts = renewable.select(*keys).unionByName(bookings.select(*keys)).unionByName(pipeline.select(*keys))
    span = facts.groupBy("account_id").agg(F.min("fiscal_year").alias("lo"), F.max("fiscal_year").alias("hi"))
    grid = span.select("account_id", F.explode(F.sequence("lo", "hi")).alias("fiscal_year"))
    per_account = grid.join(renewable, keys, "left").join(bookings, keys, "left").join(pipeline, keys, "left")
    return (
        per_account.join(parent, "account_id", "left")
        .withColumn("ultimate_parent_id", F.coalesce("ultimate_parent_id", "account_id"))
        .groupBy("ultimate_parent_id", "fiscal_year")
        .agg(
            F.countDistinct("account_id").alias("accounts"),
            F.coalesce(F.sum("renewable_arr"), F.lit(0)).cast(MONEY).alias("renewable_arr"),
            F.coalesce(F.sum("bookings_net_arr"), F.lit(0)).cast(MONEY).alias("bookings_net_arr"),
            F.coalesce(F.sum("won_deals"), F.lit(0)).cast("long").alias("won_deals"),
            F.coalesce(F.sum("open_pipeline_net_arr"), F.lit(0)).cast(MONEY).alias("open_pipeline_net_arr"),
        )
    )


# ---------------------------------------------------------------------------
# Coverage curves
# ---------------------------------------------------------------------------

CURVE_SCHEMA = T.StructType(
    [T.StructField("sales_segment", T.StringType()), T.StructField("points", T.LongType())]
    + [T.StructField(f"c{i}", T.DoubleType()) for i in range(CURVE_DEGREE + 1)]
    + [T.StructField("rmse", T.DoubleType())]
)


def coverage_points(snaps: DataFrame) -> DataFrame:
    """(segment, day in quarter, coverage) for each quarter and snapshot."""
    d = snaps.distinct().withColumn("__cq", fiscal_quarter_start("close_date")).withColumn(
        "__sq", fiscal_quarter_start("snapshot_date")
    )
    in_quarter = d.filter(F.col("__cq") == F.col("__sq"))
    per_day = in_quarter.groupBy("sales_segment", "__sq", "snapshot_date").agg(
        F.coalesce(F.sum(F.when(is_open(F.col("stage_name")), F.col("net_arr"))), F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.when(F.col("stage_name") == "Closed Won", F.col("net_arr"))), F.lit(0)).alias("booked"),
    )
    final = per_day.groupBy("sales_segment", "__sq").agg(F.max_by("booked", "snapshot_date").alias("final"))
    gap = F.col("final") - F.col("booked")
    return (
        per_day.join(final, ["sales_segment", "__sq"])
        .filter(gap > COVERAGE_MIN_GAP)
        .select(
            "sales_segment",
            F.datediff("snapshot_date", "__sq").cast("double").alias("day"),
            F.least(F.col("open") / gap, F.lit(COVERAGE_CAP)).cast("double").alias("coverage"),
        )
    )


def _fit_curve(frame: pd.DataFrame) -> pd.DataFrame:
    x, y = frame["day"].to_numpy(), frame["coverage"].to_numpy()
    degree = min(CURVE_DEGREE, max(len(x) - 1, 0))
    coef = np.zeros(CURVE_DEGREE + 1)
    if len(x):
        fitted = np.polynomial.polynomial.polyfit(x, y, degree)
        coef[: len(fitted)] = fitted
    pred = np.polynomial.polynomial.polyval(x, coef) if len(x) else np.array([])
    rmse = float(np.sqrt(np.mean((pred - y) ** 2))) if len(x) else None
    row = {"sales_segment": frame["sales_segment"].iloc[0], "points": len(x)}
    row.update({f"c{i}": float(c) for i, c in enumerate(coef)})
    row["rmse"] = rmse
    return pd.DataFrame([row])


def coverage_curves(snaps: DataFrame) -> DataFrame:
    """Least-squares quartic of coverage against days into the quarter, per segment."""
    return coverage_points(snaps).groupBy("sales_segment").applyInPandas(_fit_curve, CURVE_SCHEMA)


# ---------------------------------------------------------------------------
# Peer scorecard
# ---------------------------------------------------------------------------

def owner_metrics(snaps: DataFrame) -> DataFrame:
    latest = latest_snapshots(snaps)
    closed = latest.filter(F.col("stage_name").isin(*CLOSED_STAGES))
    won = F.col("stage_name") == "Closed Won"
    per_owner = closed.groupBy("owner_id").agg(
        F.count_if(won).cast("double").alias("won_deals"),
        F.coalesce(F.sum(F.when(won, F.col("net_arr"))), F.lit(0)).cast("double").alias("won_net_arr"),
        (F.count_if(won) / F.count("*")).cast("double").alias("win_rate"),
        F.avg(F.when(won, F.col("net_arr"))).cast("double").alias("avg_deal_size"),
    )
    return per_owner.unpivot("owner_id", ["won_deals", "won_net_arr", "win_rate", "avg_deal_size"], "metric", "value")


def peer_scores(snaps: DataFrame) -> DataFrame:
    """Each owner's metrics against peer percentiles, after dropping the lowest decile."""
    long = owner_metrics(snaps).filter(F.col("value").isNotNull())
    floor = long.groupBy("metric").agg(F.percentile("value", PEER_FLOOR_PERCENTILE).alias("__floor"))
    kept = long.join(floor, "metric").filter(F.col("value") > F.col("__floor"))
    peers = kept.groupBy("metric").agg(
        F.percentile("value", 0.25).alias("peer_p25"),
        F.percentile("value", 0.5).alias("peer_median"),
        F.percentile("value", 0.75).alias("peer_p75"),
        F.count("*").alias("peers"),
    )
    w = Window.partitionBy("metric").orderBy("value")
    return kept.join(peers, "metric").select(
        "owner_id",
        "metric",
        F.round("value", 4).alias("value"),
        F.round("peer_p25", 4).alias("peer_p25"),
        F.round("peer_median", 4).alias("peer_median"),
        F.round("peer_p75", 4).alias("peer_p75"),
        F.round(F.percent_rank().over(w), 4).alias("percentile_rank"),
        F.when(F.col("value") >= F.col("peer_p75"), "top quartile")
        .when(F.col("value") >= F.col("peer_median"), "above median")
        .when(F.col("value") >= F.col("peer_p25"), "below median")
        .otherwise("bottom quartile")
        .alias("band"),
    )


# ---------------------------------------------------------------------------
# Propensity to expand
# ---------------------------------------------------------------------------

HORIZON_DAYS = 90
FEATURES = [
    "arr_now", "arr_change_3m", "open_pipeline", "open_growth_pipeline_90d", "renewal_arr_90d", "tickets_90d", "seats_now",
]


def account_features(charges: DataFrame, snaps: DataFrame, tickets: DataFrame, at: dt.date) -> DataFrame:
    """Point-in-time features of each account at ``at`` (only data known by then)."""
    known = charges.filter(F.to_date("updated_at") <= F.lit(at))
    mrr = expand_monthly_revenue(known, at.isoformat())
    month = F.lit(at.replace(day=1))
    arr = mrr.groupBy("account_id").agg(
        F.sum(F.when(F.col("mrr_month") == F.add_months(month, -1), F.col("arr"))).alias("arr_now"),
        F.sum(F.when(F.col("mrr_month") == F.add_months(month, -4), F.col("arr"))).alias("arr_3m_ago"),
        F.sum(F.when(F.col("mrr_month") == F.add_months(month, -1), F.col("quantity"))).alias("seats_now"),
    )
    seen = snaps.filter(F.col("snapshot_date") <= F.lit(at))
    horizon = F.lit(at + dt.timedelta(days=HORIZON_DAYS))
    growth = F.col("order_type").startswith("3.") & (F.col("close_date") <= horizon)
    pipeline = latest_snapshots(seen).filter(is_open(F.col("stage_name"))).groupBy("account_id").agg(
        F.sum("net_arr").alias("open_pipeline"),
        F.sum(F.when(growth, F.col("net_arr"))).alias("open_growth_pipeline_90d"),
    )
    renewing = (
        known.filter(
            (F.col("charge_type") == "Recurring")
            & (F.col("term_end_date") > F.lit(at))
            & (F.col("term_end_date") <= horizon)
        )
        .groupBy("account_id")
        .agg((F.sum("mrr") * 12).alias("renewal_arr_90d"))
    )
    recent = tickets.filter(
        (F.to_date("created_at") <= F.lit(at)) & (F.to_date("created_at") > F.lit(at - dt.timedelta(days=HORIZON_DAYS)))
    )
    support = recent.groupBy(F.col("organization_id").alias("account_id")).agg(F.count("*").alias("tickets_90d"))
    feats = arr.join(pipeline, "account_id", "left").join(support, "account_id", "left").join(renewing, "account_id", "left")
    return feats.select(
        "account_id",
        F.coalesce("arr_now", F.lit(0)).cast("double").alias("arr_now"),
        (F.coalesce("arr_now", F.lit(0)) - F.coalesce("arr_3m_ago", F.lit(0))).cast("double").alias("arr_change_3m"),
        F.coalesce("open_pipeline", F.lit(0)).cast("double").alias("open_pipeline"),
        F.coalesce("open_growth_pipeline_90d", F.lit(0)).cast("double").alias("open_growth_pipeline_90d"),
        F.coalesce("renewal_arr_90d", F.lit(0)).cast("double").alias("renewal_arr_90d"),
        F.coalesce("tickets_90d", F.lit(0)).cast("double").alias("tickets_90d"),
        F.coalesce("seats_now", F.lit(0)).cast("double").alias("seats_now"),
    )


def expansion_labels(charges: DataFrame, at: dt.date) -> DataFrame:
    later = at + dt.timedelta(days=HORIZON_DAYS)
    mrr = expand_monthly_revenue(charges, later.isoformat())
    now_m, later_m = at.replace(day=1), later.replace(day=1)
    per = mrr.groupBy("account_id").agg(
        F.sum(F.when(F.col("mrr_month") == F.add_months(F.lit(now_m), -1), F.col("arr"))).alias("a0"),
        F.sum(F.when(F.col("mrr_month") == F.add_months(F.lit(later_m), -1), F.col("arr"))).alias("a1"),
    )
    return per.select("account_id", (F.coalesce("a1", F.lit(0)) > F.coalesce("a0", F.lit(0))).cast("double").alias("label"))


def fit_propensity(train: DataFrame, features: Sequence[str] = FEATURES):
    """Spark ML pipeline (assemble, scale, logistic regression) fitted on ``train`` (with ``label``)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.select(*rows.columns, F.round(vector_to_array("probability")[1], 6).alias("expansion_probability"))


def propensity(charges: DataFrame, snaps: DataFrame, tickets: DataFrame, train_at: dt.date, score_at: dt.date) -> DataFrame:
    """Logistic regression trained on features at ``train_at`` (labels 90 days later), scored at ``score_at``."""
    train = account_features(charges, snaps, tickets, train_at).join(expansion_labels(charges, train_at), "account_id")
    model = fit_propensity(train)
    scored = score(model, account_features(charges, snaps, tickets, score_at))
    return scored.withColumn("scored_at", F.lit(score_at))


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------

def account_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable ARR, bookings and pipeline per ultimate parent and fiscal year."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return account_years(t.accounts, t.charges, t.deal_snapshots)


def fit_coverage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment quartic fit of pipeline coverage against days into the quarter."""
    use_utc(spark)
    return coverage_curves(Tables(spark, data_dir).deal_snapshots)


def peer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's sales metrics against peer percentiles after dropping the lowest decile."""
    use_utc(spark)
    return peer_scores(Tables(spark, data_dir).deal_snapshots)


def propensity_to_expand(
    spark: SparkSession, data_dir: str, train_at: str = "2023-08-01", score_at: str = "2024-02-01"
) -> DataFrame:
    """Probability that each account grows ARR in the next 90 days, from point-in-time features."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return propensity(
        t.charges, t.deal_snapshots, t.tickets, dt.date.fromisoformat(train_at), dt.date.fromisoformat(score_at)
    )
