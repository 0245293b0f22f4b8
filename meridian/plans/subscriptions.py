"""Subscriptions and accounts: renewal lineage, account merges, terms, charge
deltas, retention reasons, renewals due, discounts, booking matches and
month-end ARR frozen as first reported.

Chains (renewals, merges) are resolved with the forest walk in
:mod:`meridian.operators.graph`; everything else is keyed by subscription or
charge, whose row counts per key are bounded by versions and months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import fiscal_year, month_index, month_start, to_date_literal
from meridian.operators.graph import resolve_paths
from meridian.plans.dimensions import TIER_DEFAULT, TIER_RULES, first_match
from meridian.plans.revenue import DEFAULT_AS_OF, expand_monthly_revenue
from meridian.plans.sales import latest_snapshots
from meridian.session import use_utc
from meridian.sources.tables import Tables

MONEY = "decimal(18,2)"
FREEZE_DAY_OFFSET = 8  # month-end ARR is frozen as known on the 8th day after month end


# ---------------------------------------------------------------------------
# Chains
# ---------------------------------------------------------------------------

def renewal_links(charges: DataFrame) -> DataFrame:
    """Distinct (predecessor, successor) names; unknown names and self links dropped."""
    names = charges.select(F.col("subscription_name").alias("successor")).distinct()
    listed = charges.select(
        F.col("subscription_name").alias("predecessor"),
        F.explode(F.split(F.coalesce("renewal_subscription_names", F.lit("")), ",")).alias("successor"),
    ).select("predecessor", F.trim("successor").alias("successor"))
    return (
        listed.filter((F.col("successor") != "") & (F.col("successor") != F.col("predecessor")))
        .distinct()
        .join(names, "successor", "left_semi")
    )


def renewal_tree(charges: DataFrame) -> DataFrame:
    starts = charges.groupBy("subscription_name").agg(F.min("term_start_date").alias("first_term_start"))
    links = renewal_links(charges)
    chosen = (
        links.join(starts.withColumnRenamed("subscription_name", "predecessor"), "predecessor")
        .groupBy("successor")
        .agg(F.min_by("predecessor", F.struct("first_term_start", "predecessor")).alias("parent"))
    )
    nodes = starts.join(chosen, starts["subscription_name"] == chosen["successor"], "left").select(
        "subscription_name", "parent"
    )
    paths = resolve_paths(nodes, "subscription_name", "parent")
    successors = links.groupBy(F.col("predecessor").alias("id")).agg(F.countDistinct("successor").alias("n"))
    return (
        paths.join(starts.select(F.col("subscription_name").alias("root"), "first_term_start"), "root")
        .join(successors, "id", "left")
        .select(
            F.col("id").alias("subscription_name"),
            F.col("root").alias("root_subscription_name"),
            (F.size("path") - 1).cast("int").alias("depth"),
            month_start("first_term_start").alias("cohort_month"),
            F.coalesce("n", F.lit(0)).cast("int").alias("successor_count"),
        )
    )


def account_survivors(accounts: DataFrame) -> DataFrame:
    paths = resolve_paths(accounts, "account_id", "merged_to_account_id")
    flags = paths.select(F.col("id").alias("root"), F.col("parent_missing").alias("__dangling")).join(
        accounts.select(F.col("account_id").alias("root"), F.col("is_deleted").alias("__deleted")), "root"
    )
    hops = (F.size("path") - 1).cast("int")
    dead = F.coalesce(F.col("__deleted"), F.lit(False)) | F.col("__dangling")
    return paths.join(flags, "root").select(
        F.col("id").alias("account_id"),
        F.when(dead, F.lit(-1).cast("long")).otherwise(F.col("root")).alias("surviving_account_id"),
        hops.alias("hops"),
        (hops > 0).alias("is_merged"),
    )


# ---------------------------------------------------------------------------
# Terms, deltas and retention
# ---------------------------------------------------------------------------

def valid_versions(charges: DataFrame) -> DataFrame:
    """Subscription versions that are no drafts and not superseded by a later version starting no later."""
    versions = charges.filter("subscription_status <> 'Draft'").groupBy("subscription_name", "subscription_version").agg(
        F.min("term_start_date").alias("term_start_date"),
        F.max("term_end_date").alias("term_end_date"),
        F.sum(F.when(F.col("charge_type") == "Recurring", F.col("mrr"))).alias("term_mrr"),
    )
    later = Window.partitionBy("subscription_name").orderBy("subscription_version").rowsBetween(1, Window.unboundedFollowing)
    return versions.withColumn("__later_start", F.min("term_start_date").over(later)).filter(
        F.col("__later_start").isNull() | (F.col("term_start_date") < F.col("__later_start"))
    ).drop("__later_start")


def terms(charges: DataFrame) -> DataFrame:
    v = valid_versions(charges)
    per_term = v.groupBy("subscription_name", "term_start_date", "term_end_date").agg(
        F.max_by(F.struct("subscription_version", "term_mrr"), "subscription_version").alias("__v")
    )
    w = Window.partitionBy("subscription_name").orderBy("term_start_date", "term_end_date")
    return per_term.select(
        "subscription_name",
        "term_start_date",
        "term_end_date",
        F.col("__v.subscription_version").alias("subscription_version"),
        F.col("__v.term_mrr").cast(MONEY).alias("term_mrr"),
        F.lead("term_start_date").over(w).alias("renewal_term_start_date"),
        F.lead("__v.term_mrr").over(w).cast(MONEY).alias("renewal_mrr"),
    )


def charge_segment_deltas(charges: DataFrame, as_of: dt.date) -> DataFrame:
    """Each charge segment against the one before it, and what is left to bill.

    ``future_billings`` is the MRR of the months after that of ``as_of``, up to the end of the charge or, if it is
    open, of its term. Only the last segment of an active recurring charge has any; those before it are replaced.
    """
    w = Window.partitionBy("charge_number").orderBy("subscription_version", "effective_start_date", "charge_id")
    last = Window.partitionBy("charge_number")
    mrr, qty = F.coalesce("mrr", F.lit(0)), F.col("quantity")
    prev_mrr, prev_qty = F.lag("mrr").over(w), F.lag("quantity").over(w)
    is_last = F.row_number().over(w) == F.count("*").over(last)
    term_months = F.greatest(month_index("term_end_date") - month_index("term_start_date"), F.lit(1))
    trueup = F.lower(F.trim("product_name")) == "trueup"
    next_month = F.greatest(month_index("effective_start_date"), month_index(F.lit(as_of)) + 1)
    months_left = F.greatest(month_index(F.coalesce("effective_end_date", "term_end_date")) - next_month, F.lit(0))
    billable = is_last & (F.col("subscription_status") == "Active") & (F.col("charge_type") == "Recurring")
    return charges.select(
        "charge_id",
        "charge_number",
        "subscription_name",
        "subscription_version",
        "effective_start_date",
        "effective_end_date",
        F.col("mrr").cast(MONEY).alias("mrr"),
        F.coalesce(prev_mrr, F.lit(0)).cast(MONEY).alias("previous_mrr"),
        (mrr - F.coalesce(prev_mrr, F.lit(0))).cast(MONEY).alias("delta_mrr"),
        qty.alias("quantity"),
        (qty - F.coalesce(prev_qty, F.lit(0))).cast("long").alias("delta_quantity"),
        is_last.alias("is_last_segment"),
        F.when(is_last & (F.col("effective_end_date") <= F.lit(as_of)), -mrr).otherwise(F.lit(0)).cast(MONEY).alias(
            "ended_reversal_mrr"
        ),
        F.when(trueup & F.col("term_end_date").isNotNull(), F.col("mrr") * 12 / term_months).cast(MONEY).alias(
            "trueup_monthly_spread"
        ),
        F.when(billable, F.coalesce(mrr * months_left, F.lit(0))).otherwise(F.lit(0)).cast(MONEY).alias("future_billings"),
    )


def retention_labels(charges: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each subscription's MRR against that of a year later, and what the change is made of.

    The seat effect is the change in seats at the old price per seat. What remains
    comes from the rate: it counts as a product effect if the product changed, else
    as a price effect. The cause is the effect that is not zero, or "mixed" if
    several are; a cancelled or unchanged subscription has none.
    """
    # Charges grow manyfold when they are spread over months. Put together by subscription before that, and over all
    # partitions, they need no further shuffle and no task gets many of them.
    partitions = int(charges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mrr = expand_monthly_revenue(charges.repartition(partitions, "subscription_name"), as_of)
    tier = first_match(F.lower(F.trim("product_name")), TIER_RULES, TIER_DEFAULT)
    monthly = mrr.groupBy("subscription_name", "mrr_month").agg(
        F.sum("mrr").alias("mrr"),
        F.sum("quantity").alias("seats"),
        F.max_by(tier, F.struct("mrr", tier)).alias("product_category"),
    )
    year_later = Window.partitionBy("subscription_name").orderBy(month_index("mrr_month")).rangeBetween(12, 12)
    last_month = expand_monthly_revenue(charges, as_of).agg(F.max("mrr_month")).scalar()
    j = monthly.withColumns(
        {
            "new_mrr": F.first("mrr").over(year_later),
            "new_seats": F.first("seats").over(year_later),
            "new_category": F.first("product_category").over(year_later),
        }
    ).filter((F.col("mrr") > 0) & (F.add_months("mrr_month", 12) <= last_month))
    before, after = F.col("mrr"), F.coalesce("new_mrr", F.lit(0))
    seats, new_seats = F.coalesce("seats", F.lit(0)), F.coalesce("new_seats", F.lit(0))
    price = F.when(seats != 0, before / seats)
    by_seats = F.round(F.coalesce((new_seats - seats) * price, F.lit(0)), 2)
    by_rate = F.round(after - before, 2) - by_seats
    moved = ~F.col("product_category").eqNullSafe(F.col("new_category"))
    effects = {"seats": by_seats, "price": F.when(~moved, by_rate).otherwise(0), "product": F.when(moved, by_rate).otherwise(0)}
    causes = F.array_compact(F.array(*[F.when(F.abs(effect) >= 0.01, name) for name, effect in effects.items()]))
    direction = F.get(F.array(F.lit("Downgraded"), F.lit("Maintained"), F.lit("Upgraded")), (F.signum(after - before) + 1).cast("int"))
    return j.select(
        "subscription_name",
        F.col("mrr_month").alias("original_month"),
        F.add_months("mrr_month", 12).alias("retention_month"),
        before.cast(MONEY).alias("original_mrr"),
        after.cast(MONEY).alias("new_mrr"),
        seats.cast("long").alias("original_seats"),
        new_seats.cast("long").alias("new_seats"),
        F.col("product_category").alias("original_product_category"),
        F.col("new_category").alias("new_product_category"),
        F.when(after == 0, "Cancelled").otherwise(direction).alias("retention_type"),
        *[F.when(after != 0, effect).cast(MONEY).alias(f"{name}_effect") for name, effect in effects.items()],
        F.when((after != 0) & (F.size(causes) > 0), F.when(F.size(causes) == 1, causes[0]).otherwise("mixed")).alias("cause"),
    )


def renewals_due(charges: DataFrame) -> DataFrame:
    """ARR up for renewal per fiscal year from the last valid version of each term.

    Recurring charges ending with the term carry its ARR. Terms snap to whole
    years; a multi-year term yields one renewal row per year boundary, and at
    each of them the term's whole ARR is up for renewal.
    """
    t = terms(charges).filter(F.col("term_end_date").isNotNull())
    ending = charges.filter((F.col("charge_type") == "Recurring") & F.col("mrr").isNotNull()).select(
        "subscription_name", "subscription_version", "effective_end_date", "mrr"
    )
    arr = (
        t.join(ending, ["subscription_name", "subscription_version"])
        .filter(F.col("effective_end_date") == F.col("term_end_date"))
        .groupBy("subscription_name", "term_start_date", "term_end_date")
        .agg((F.sum("mrr") * 12).alias("term_arr"))
    )
    years = F.greatest(F.round((month_index("term_end_date") - month_index("term_start_date")) / 12), F.lit(1)).cast("int")
    rows = arr.withColumn("__years", years).select(
        "subscription_name",
        "term_start_date",
        "term_end_date",
        "term_arr",
        "__years",
        F.explode(F.sequence(F.lit(1), F.col("__years"))).alias("renewal_number"),
    )
    renewal_date = F.when(
        F.col("renewal_number") == F.col("__years"), F.col("term_end_date")
    ).otherwise(F.add_months("term_start_date", F.col("renewal_number") * 12))
    return rows.select(
        "subscription_name",
        "term_start_date",
        "term_end_date",
        renewal_date.alias("renewal_date"),
        fiscal_year(renewal_date).alias("fiscal_year"),
        (F.col("renewal_number") < F.col("__years")).alias("is_interim"),
        F.col("term_arr").cast(MONEY).alias("arr_up_for_renewal"),
    )


def discounts(charges: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per seat and paid share of list ARR per subscription.

    Invoice lines carry the customer account, not the subscription, so each
    account's invoiced USD is shared among its subscriptions by ARR.
    """
    signed = charges.filter("subscription_status <> 'Draft'")
    latest = signed.groupBy("subscription_name").agg(F.max("subscription_version").alias("subscription_version"))
    recurring = signed.join(latest, ["subscription_name", "subscription_version"]).filter("charge_type = 'Recurring'")
    subs = recurring.groupBy("subscription_name", "account_id").agg(
        (F.sum("mrr") * 12).alias("arr"),
        F.sum("quantity").alias("seats"),
        F.greatest(F.max(month_index("term_end_date") - month_index("term_start_date")) / 12, F.lit(1.0)).alias("term_years"),
    )
    invoiced = (
        lines.filter((F.col("transaction_type") == "Invoice") & F.col("entity_id").isNotNull() & (F.col("account_type") == "Income"))
        .groupBy(F.col("entity_id").alias("account_id"))
        .agg(F.sum(F.col("amount") * F.col("exchange_rate")).alias("invoiced_usd"))
    )
    acct_arr = subs.groupBy("account_id").agg(F.sum("arr").alias("__acct_arr"))
    j = subs.join(acct_arr, "account_id").join(invoiced, "account_id", "left")
    share = F.when(F.col("__acct_arr") != 0, F.coalesce("invoiced_usd", F.lit(0)) * F.col("arr") / F.col("__acct_arr"))
    return j.select(
        "subscription_name",
        "account_id",
        F.col("arr").cast(MONEY).alias("arr"),
        F.col("seats").cast("long").alias("seats"),
        F.when(F.col("seats") != 0, F.round(F.col("arr") / F.col("seats"), 2)).cast(MONEY).alias("arr_per_seat"),
        F.round(share, 2).cast(MONEY).alias("invoiced_usd"),
        F.when((F.col("arr") * F.col("term_years")) != 0, F.round(F.abs(share) / (F.col("arr") * F.col("term_years")), 4))
        .cast("double")
        .alias("paid_share"),
    )


def booking_matches(lines: DataFrame, snaps: DataFrame) -> DataFrame:
    """Match invoices to won deals of the same account by value, the nearest close first.

    The invoiced amount is looked up among the deals' amounts, and if there is none
    among their changes in contract value (net ARR). Invoices of another value stay
    unmatched. Both sides meet on account and value, so an account with many invoices
    and deals does not pair them all.
    """
    invoices = (
        lines.filter((F.col("transaction_type") == "Invoice") & F.col("entity_id").isNotNull() & (F.col("account_type") == "AcctRec"))
        .groupBy("transaction_id", F.col("entity_id").alias("account_id"))
        .agg(F.sum("amount").alias("invoice_amount"), F.min("transaction_date").alias("invoice_date"))
        .withColumn("value", F.abs("invoice_amount").cast(MONEY))
    )
    won = latest_snapshots(snaps).filter("stage_name = 'Closed Won'").select("opportunity_id", "account_id", "close_date", "amount", "net_arr")
    values = won.select(
        "opportunity_id", "account_id", "close_date",
        F.stack(F.lit(2), F.lit("invoice_amount"), F.col("amount"), F.lit("contract_value_change"), F.col("net_arr")).alias("match_type", "value"),
    ).withColumn("value", F.abs("value").cast(MONEY)).filter("value > 0")
    order = F.struct(
        F.col("match_type") != "invoice_amount", F.abs(F.datediff("invoice_date", "close_date")), "opportunity_id"
    )
    best = invoices.join(values, ["account_id", "value"]).groupBy("transaction_id", "account_id").agg(
        F.min_by("opportunity_id", order).alias("opportunity_id"), F.min_by("match_type", order).alias("match_type")
    )
    return invoices.join(best, ["transaction_id", "account_id"], "left").select(
        "transaction_id", "account_id", F.col("invoice_amount").cast(MONEY).alias("invoice_amount"), "invoice_date", "opportunity_id", "match_type"
    )


def frozen_arr(charges: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Month-end ARR as known on the freeze day versus the current view."""
    mrr = expand_monthly_revenue(charges, as_of, keep=("updated_at",))
    freeze_day = F.date_add(F.last_day("mrr_month"), FREEZE_DAY_OFFSET)
    known = F.to_date("updated_at") <= freeze_day
    return mrr.groupBy(F.col("mrr_month").alias("arr_month")).agg(
        F.sum(F.when(known, F.col("arr")).otherwise(0)).cast(MONEY).alias("frozen_arr"),
        F.sum("arr").cast(MONEY).alias("current_arr"),
    ).withColumn("difference", (F.col("current_arr") - F.col("frozen_arr")).cast(MONEY)).withColumn(
        "freeze_date", F.date_add(F.last_day("arr_month"), FREEZE_DAY_OFFSET)
    )


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------

def _charges(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, data_dir).charges


def renewal_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscription's original ancestor, depth and cohort month along renewal links."""
    return renewal_tree(_charges(spark, data_dir))


def resolve_account_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's surviving account along merge pointers."""
    use_utc(spark)
    return account_survivors(Tables(spark, data_dir).accounts)


def subscription_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscription term from its valid versions, with the renewal term's MRR."""
    return terms(_charges(spark, data_dir))


def charge_deltas(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per charge segment: change in MRR and seats, reversal when the last segment ends, spread true-ups."""
    return charge_segment_deltas(_charges(spark, data_dir), to_date_literal(as_of))


def retention_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscription's year-over-year change labelled with its type and cause."""
    return retention_labels(_charges(spark, data_dir))


def available_to_renew(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARR up for renewal per fiscal year, with interim rows for multi-year terms."""
    return renewals_due(_charges(spark, data_dir))


def discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARR per seat and the paid share of list ARR per subscription."""
    return discounts(_charges(spark, data_dir), Tables(spark, data_dir).ledger_lines)


def match_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices matched to won deals by amount, falling back to the change in contract value."""
    t = Tables(spark, data_dir)
    use_utc(spark)
    return booking_matches(t.ledger_lines, t.deal_snapshots)


def frozen_month_end_arr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ARR as known on the 8th day after month end against the current view."""
    return frozen_arr(_charges(spark, data_dir))
