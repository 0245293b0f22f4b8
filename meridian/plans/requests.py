"""Customer requests for product changes, ranked by the revenue behind them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.plans.revenue import arr_mart
from meridian.session import use_utc
from meridian.sources.tables import Tables

CLOSED_STAGES = ("Closed Won", "Closed Lost", "Disqualified")
ARR_MONTH = dt.date(2024, 1, 1)


def latest_deals(snapshots: DataFrame) -> DataFrame:
    """Account, stage and net ARR of each deal in its latest snapshot; of equal ones the greatest net ARR."""
    newest = F.max_by(F.struct("account_id", "stage_name", "net_arr"), F.struct("snapshot_date", "net_arr"))
    return snapshots.groupBy("opportunity_id").agg(newest.alias("deal")).select("opportunity_id", "deal.*")


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, 0.0).otherwise(part / whole)


def request_links(items: DataFrame, tickets: DataFrame, deals: DataFrame) -> DataFrame:
    """Links of open issues to customers: issue, account, deal with its net ARR, and priority.

    The account is that of the link, its ticket or its deal. A link that was made again counts once, as it
    was last. Links without an account and links to closed or unknown deals are left out.
    """
    links = items.filter("state = 'opened' AND item_type = 'Issue'").select("work_item_id", "weight", F.inline("request_links"))
    asked = tickets.select("ticket_id", "organization_id")
    sold = deals.filter(~F.col("stage_name").isin(*CLOSED_STAGES)).select("opportunity_id", F.col("account_id").alias("deal_account"), "net_arr")
    named = links.join(asked, "ticket_id", "left").join(sold, "opportunity_id", "left").filter("opportunity_id IS NULL OR deal_account IS NOT NULL")
    named = named.withColumn("account_id", F.coalesce("account_id", "organization_id", "deal_account")).filter("account_id IS NOT NULL")
    last = F.max_by(F.struct("request_priority", "net_arr", "weight"), F.struct("updated_at", "link_id"))
    return named.groupBy("work_item_id", "account_id", "opportunity_id", "ticket_id").agg(last.alias("last")).select(
        "work_item_id", "account_id", "opportunity_id", "last.weight",
        F.coalesce("last.request_priority", F.lit(1)).cast("double").alias("priority"),
        F.coalesce("last.net_arr", F.lit(0)).cast("double").alias("net_arr"),
    )


def request_scores(links: DataFrame, account_arr: DataFrame) -> DataFrame:
    """Score of each issue: its part of the revenue of all deals and accounts that ask for it.

    A deal's net ARR is divided among its account's requests for that deal, an account's ARR among all its
    requests. Each request takes part by its priority, split between deal and account by their size. The sums
    that shares refer to are aggregated and joined, so an account with very many requests needs no large group.
    """
    known = links.join(account_arr, "account_id", "left").withColumn("arr", F.coalesce("arr", F.lit(0.0)))
    n, a, both = F.col("net_arr"), F.col("arr"), F.col("net_arr") + F.col("arr")
    weighed = known.withColumn("growth", _ratio(F.col("priority") * n, both)).withColumn("retention", _ratio(F.col("priority") * a, both))
    deals = weighed.filter("opportunity_id IS NOT NULL").groupBy("account_id", "opportunity_id").agg(F.sum("growth").alias("all_growth"))
    accounts = weighed.groupBy("account_id").agg(F.sum("retention").alias("all_retention"))
    shared = weighed.join(deals, ["account_id", "opportunity_id"], "left").join(accounts, "account_id")
    scores = shared.groupBy(F.col("work_item_id").alias("issue_id")).agg(
        F.count("*").alias("links"),
        F.sum(F.coalesce(_ratio(n * F.col("growth"), F.col("all_growth")), F.lit(0.0))).alias("growth_score"),
        F.sum(_ratio(a * F.col("retention"), F.col("all_retention"))).alias("retention_score"),
        F.first("weight").alias("weight"),
    )
    total = F.col("growth_score") + F.col("retention_score")
    return scores.select(
        "issue_id", "links", "growth_score", "retention_score", total.alias("priority_score"),
        F.when(F.col("weight") != 0, total / F.col("weight")).alias("weighted_score"),
    )


def prioritise_requests(spark: SparkSession, data_dir: str, month: dt.date = ARR_MONTH) -> DataFrame:
    """Open customer requests with the deal and account ARR behind them."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    arr = arr_mart(spark, data_dir).filter(F.col("mrr_month") == F.lit(month)).groupBy("account_id").agg(F.sum("arr").cast("double").alias("arr"))
    return request_scores(request_links(t.work_items, t.tickets, latest_deals(t.deal_snapshots)), arr)
