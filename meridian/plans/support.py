"""Support tickets: priority history, first-reply SLA, survey scores, reply
time percentiles and tag sets.

Audit logs live in an array column on each ticket, so priority history and
the priority in force at reply time are array expressions evaluated row by
row with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import month_start
from meridian.operators.relational import intersect_intervals
from meridian.session import use_utc
from meridian.sources.tables import Tables

BACKLOG_END = dt.date(2024, 1, 31)
SLA_TARGET_MINUTES = {"urgent": 30, "high": 240, "normal": 480, "low": 1440}
WEEKEND_ALLOWANCE_MINUTES = 2880
FRIDAY_CUTOFF_HOUR = {"high": 20, "normal": 16}  # UTC hour from which Friday tickets get the allowance


def priority_intervals(tickets: DataFrame) -> DataFrame:
    changes = tickets.select("ticket_id", F.posexplode("audits").alias("pos", "a")).filter(
        F.col("a.field") == "priority"
    )
    w = Window.partitionBy("ticket_id").orderBy(F.col("a.audit_at"), F.col("pos"))
    return changes.select(
        "ticket_id",
        F.col("a.audit_at").alias("valid_from"),
        F.lead("a.audit_at").over(w).alias("valid_to"),
        F.col("a.new_value").alias("priority"),
        F.row_number().over(w).cast("int").alias("change_number"),
    )


def field_history(tickets: DataFrame, field: str) -> DataFrame:
    """The values a ticket's field has had since the ticket was created, null before its first change."""
    changes = F.filter(
        F.transform("audits", lambda a, i: F.struct(a["audit_at"].alias("at"), i.alias("pos"), a["field"].alias("field"), a["new_value"].alias("value"))),
        lambda a: (a["field"] == field) & a["at"].isNotNull(),
    )
    unset = F.struct(F.lit(None).cast("timestamp").alias("at"), F.lit(-1).alias("pos"), F.lit(field).alias("field"), F.lit(None).cast("string").alias("value"))
    rows = tickets.select("ticket_id", "created_at", F.inline(F.concat(F.array(unset), changes)))
    began = F.greatest("created_at", F.coalesce("at", "created_at"))
    w = Window.partitionBy("ticket_id").orderBy(F.col("at").asc_nulls_first(), "pos")
    return rows.select("ticket_id", F.col("value").alias(field), began.alias("valid_from"), F.lead(began).over(w).alias("valid_to"))


def backlog_by_day(tickets: DataFrame, until: dt.date) -> DataFrame:
    """Open tickets and their age at the end of each day, by the priority and service policy then in force.

    Tickets that share values, days and age are counted before they are spread over the days.
    """
    both = intersect_intervals(field_history(tickets, "priority"), field_history(tickets, "sla_policy"), "ticket_id")
    spans = both.join(tickets.select(F.col("ticket_id").alias("a_ticket_id"), "created_at", "solved_at"), "a_ticket_id")
    first = F.to_date("valid_from").alias("first_day")
    last = F.least(F.date_sub(F.to_date(F.least("valid_to", "solved_at")), 1), F.lit(until)).alias("last_day")
    counted = spans.groupBy(F.col("a_priority").alias("priority"), F.col("b_sla_policy").alias("sla_policy"), first, last, F.to_date("created_at").alias("created")).count()
    days = counted.filter("first_day <= last_day").withColumn("backlog_date", F.explode(F.sequence("first_day", "last_day")))
    age = F.date_diff("backlog_date", "created")
    return days.groupBy("backlog_date", "priority", "sla_policy").agg(
        F.sum("count").alias("open_tickets"), F.sum(age * F.col("count")).alias("total_age_days"), F.max(age).alias("oldest_age_days")
    )


def sla_rows(tickets: DataFrame) -> DataFrame:
    replied = tickets.filter(F.col("first_reply_minutes").isNotNull())
    reply_at = F.col("created_at") + F.make_dt_interval(mins=F.col("first_reply_minutes"))
    indexed = F.transform(
        "audits",
        lambda a, i: F.struct(
            a["audit_at"].alias("at"), i.alias("pos"), a["new_value"].alias("value"), a["field"].alias("field")
        ),
    )
    in_force = F.filter(indexed, lambda a: (a["field"] == "priority") & (a["at"] <= F.col("__reply_at")))
    priority = F.when(F.size(in_force) > 0, F.array_max(in_force)["value"]).otherwise(F.col("priority"))
    with_priority = replied.withColumn("__reply_at", reply_at).withColumn("priority_at_reply", priority)

    p = F.col("priority_at_reply")
    base = None
    for name, minutes in SLA_TARGET_MINUTES.items():
        base = F.when(p == name, minutes) if base is None else base.when(p == name, minutes)
    dow = F.dayofweek("created_at")  # 1 = Sunday, 6 = Friday, 7 = Saturday
    hour = F.hour("created_at")
    weekend = (dow == 1) | (dow == 7)
    allowance = (
        ((p == "high") & (weekend | ((dow == 6) & (hour >= FRIDAY_CUTOFF_HOUR["high"]))))
        | ((p == "normal") & (weekend | ((dow == 6) & (hour >= FRIDAY_CUTOFF_HOUR["normal"]))))
    )
    target = base + F.when(allowance, WEEKEND_ALLOWANCE_MINUTES).otherwise(0)
    return with_priority.select(
        "ticket_id",
        "priority_at_reply",
        "first_reply_minutes",
        target.cast("int").alias("target_minutes"),
        (F.col("first_reply_minutes") <= target).alias("sla_met"),
    )


def nps_rows(tickets: DataFrame) -> DataFrame:
    score = F.col("nps_score")
    mapped = F.when(score >= 9, 100).when(score >= 7, 0).when(score.isNotNull(), -100)
    rating = F.col("satisfaction_rating")
    agg = tickets.groupBy(month_start("created_at").alias("month"), "ticket_form").agg(
        F.count(score).alias("responses"),
        F.round(F.avg(mapped), 2).cast("double").alias("nps"),
        F.count_if(score >= 9).alias("promoters"),
        F.count_if(score <= 6).alias("detractors"),
        F.count_if(rating.isin("good", "bad")).alias("rated"),
        F.count_if(rating == "good").alias("__good"),
    )
    return agg.filter("responses > 0 OR rated > 0").select(
        "month",
        "ticket_form",
        "responses",
        "nps",
        "promoters",
        "detractors",
        "rated",
        F.when(F.col("rated") > 0, F.round(F.col("__good") / F.col("rated"), 4)).cast("double").alias("satisfaction"),
    )


def trailing_satisfaction(tickets: DataFrame, months: int = 3) -> DataFrame:
    """Share of good ratings over each rated month and the rated months before it, ``months`` in all.

    The ratio is taken from the sums, so busy months weigh more. The window runs over monthly totals only.
    """
    monthly = (
        tickets.filter(F.col("satisfaction_rating").isin("good", "bad"))
        .groupBy(month_start("created_at").alias("month"))
        .agg(F.count("*").alias("rated"), F.count_if(F.col("satisfaction_rating") == "good").alias("good"))
    )
    w = Window.orderBy("month").rowsBetween(1 - months, 0)
    rated, good = f"rated_{months}m", f"good_{months}m"
    return monthly.withColumns({rated: F.sum("rated").over(w), good: F.sum("good").over(w)}).withColumn(
        f"satisfaction_{months}m", F.round(F.col(good) / F.col(rated), 4)
    )


def reply_percentiles(tickets: DataFrame) -> DataFrame:
    m = F.col("first_reply_minutes")
    return (
        tickets.filter(m.isNotNull())
        .groupBy("priority", "ticket_form")
        .agg(
            F.count("*").alias("tickets"),
            F.percentile(m, 0.5).alias("median_minutes"),
            F.percentile(m, 0.75).alias("p75_minutes"),
            F.percentile(m, 0.9).alias("p90_minutes"),
            F.round(F.avg(m), 4).alias("mean_minutes"),
            F.round(F.stddev_samp(m), 4).alias("stddev_minutes"),
        )
        .select(
            "priority",
            "ticket_form",
            "tickets",
            *[F.col(c).cast("double").alias(c) for c in ("median_minutes", "p75_minutes", "p90_minutes", "mean_minutes", "stddev_minutes")],
        )
    )


def tag_sets(tickets: DataFrame) -> DataFrame:
    t = tickets.filter(F.col("organization_id").isNotNull()).withColumn("month", month_start("created_at"))
    tag_counts = (
        t.select("organization_id", "month", "ticket_id", F.explode(F.array_distinct("tags")).alias("tag"))
        .groupBy("organization_id", "month", "tag")
        .agg(F.count("*").alias("n"))
        .groupBy("organization_id", "month")
        .agg(
            F.array_sort(F.collect_list("tag")).alias("tags"),
            F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias("tag_counts"),
        )
    )
    per_group = t.groupBy("organization_id", "month").agg(
        F.count("*").alias("tickets"),
        F.array_join(F.transform(F.array_sort(F.collect_list("ticket_id")), lambda x: x.cast("string")), ",").alias(
            "ticket_list"
        ),
    )
    return per_group.join(tag_counts, ["organization_id", "month"], "left").select(
        "organization_id",
        "month",
        "tickets",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        F.coalesce("tag_counts", F.create_map().cast("map<string,bigint>")).alias("tag_counts"),
        "ticket_list",
    )


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, data_dir).tickets


def ticket_priority_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket's priority intervals rebuilt from its change log."""
    return priority_intervals(_tickets(spark, data_dir))


def ticket_backlog_daily(spark: SparkSession, data_dir: str, until: dt.date = BACKLOG_END) -> DataFrame:
    """Open tickets at the end of each day, by the priority and service policy in force."""
    use_utc(spark)
    return backlog_by_day(Tables(spark, data_dir).tickets, until)


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each replied ticket met the first-reply target for the priority in force at reply."""
    return sla_rows(_tickets(spark, data_dir))


def nps_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net promoter score and satisfaction share by ticket form."""
    return nps_rows(_tickets(spark, data_dir))


def rolling_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support satisfaction per month over the last three months with ratings."""
    return trailing_satisfaction(_tickets(spark, data_dir))


def reply_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact first-reply percentiles, mean and deviation by priority and form."""
    return reply_percentiles(_tickets(spark, data_dir))


def ticket_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: ticket count, sorted tags, tag counts and ticket ids."""
    return tag_sets(_tickets(spark, data_dir))
