"""One log of what people do in the product, and the reports that rest on it.

Issues, merge requests, their comments and CI pipelines become events of one shape, each with the plan
that its top-level namespace had at that moment. Namespaces and their plans are joined as one row per
namespace that holds the few plans it has had, so a join never multiplies events.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.calendar import month_start, months_apart
from meridian.operators.checks import assert_key
from meridian.operators.relational import breakouts
from meridian.plans.namespaces import namespace_paths, plan_runs
from meridian.session import run_folder, use_utc
from meridian.sources.monthly import MonthlyTable, month_digests
from meridian.sources.tables import Tables
from meridian.sources.versioned import HadoopFS

STAGES = {
    "incident_labeled_issues": "monitor",
    "issue_creation_other": "plan",
    "issue_note_creation": "plan",
    "merge_request_creation": "create",
    "merge_request_note_creation": "create",
    "ci_pipeline_creation": "verify",
}
EVENT_COLUMNS = [
    "event_id", "event_name", "stage_name", "event_created_at", "project_id", "namespace_id", "top_namespace_id",
    "user_id", "days_since_signup", "plan_at_event",
]
PAID_PLANS = ("premium", "ultimate")
KMEANS_STARTS = 8
REPORT_END = dt.date(2024, 2, 1)
DAILY_KEYS = ["event_date", "user_id", "top_namespace_id", "event_name"]


def entity_events(items: DataFrame, pipelines: DataFrame) -> DataFrame:
    """One row per work item, comment and pipeline: id, name, time, project, namespace and user."""

    def event(entity: Column, name: Column, user: Column, at: Column) -> Column:
        return F.struct(entity.alias("entity_id"), name.alias("event_name"), user.alias("user_id"), at.alias("event_created_at"))

    kind = F.col("item_type")
    incident = F.coalesce(F.exists("labels", lambda x: F.lower(x) == "incident"), F.lit(False))
    created = F.when(kind == "Issue", F.when(incident, "incident_labeled_issues").otherwise("issue_creation_other")).when(kind == "MergeRequest", "merge_request_creation")
    noted = F.when(kind == "Issue", "issue_note_creation").when(kind == "MergeRequest", "merge_request_note_creation")
    # Single fields of the comments, so that their texts are never read.
    notes = F.arrays_zip(*[F.col(f"notes.{c}").alias(c) for c in ("note_id", "author_id", "created_at")])
    events = F.concat(
        F.array(event(F.col("work_item_id"), created, F.col("author_id"), F.col("created_at"))),
        F.transform(notes, lambda n: event(n["note_id"], noted, n["author_id"], n["created_at"])),
    )
    of_items = items.select("project_id", "namespace_id", F.inline(events)).filter("event_name IS NOT NULL")
    of_pipelines = pipelines.select(
        "project_id", "namespace_id", F.col("pipeline_id").alias("entity_id"), F.lit("ci_pipeline_creation").alias("event_name"), "user_id",
        F.col("created_at").alias("event_created_at"),
    )
    return of_items.unionByName(of_pipelines)


def namespace_plans(extracts: DataFrame) -> DataFrame:
    """For each namespace ever seen, its top-level namespace and that one's plans over time."""
    tops = namespace_paths(extracts).select("namespace_id", F.col("ultimate_parent_id").alias("top_namespace_id"))
    plans = plan_runs(extracts).groupBy(F.col("namespace_id").alias("top_namespace_id")).agg(
        F.collect_list(F.struct("run_start", "run_end", "plan_name")).alias("plans")  # one per extract at most
    )
    known = extracts.select("namespace_id").distinct().join(tops, "namespace_id", "left")
    known = known.withColumn("top_namespace_id", F.coalesce("top_namespace_id", "namespace_id"))
    return known.join(plans, "top_namespace_id", "left").select("namespace_id", "top_namespace_id", "plans")


def event_log(items: DataFrame, pipelines: DataFrame, users: DataFrame, extracts: DataFrame) -> DataFrame:
    """Events with their stage, top-level namespace, plan at the time and days since the user's sign-up.

    Events of blocked users, and events that precede their user's sign-up, are left out.
    """
    people = users.select("user_id", F.to_date("created_at").alias("signed_up"), "user_state")
    found = entity_events(items, pipelines).join(people, "user_id", "left").join(namespace_plans(extracts), "namespace_id", "left")
    at = F.col("event_created_at")
    in_force = F.filter("plans", lambda p: (p["run_start"] <= at) & (p["run_end"].isNull() | (at < p["run_end"])))
    stages = F.create_map(*[F.lit(x) for pair in STAGES.items() for x in pair])
    return (
        found.withColumn("days_since_signup", F.date_diff(F.to_date(at), "signed_up"))
        .filter("coalesce(days_since_signup, 0) >= 0 AND coalesce(user_state, '') <> 'blocked'")
        .withColumn("event_id", F.md5(F.concat_ws("-", "entity_id", "event_name")))
        .withColumn("stage_name", stages[F.col("event_name")])
        .withColumn("top_namespace_id", F.coalesce("top_namespace_id", "namespace_id"))
        .withColumn("plan_at_event", F.coalesce(F.get(in_force, 0)["plan_name"], F.lit("free")))
        .select(*EVENT_COLUMNS)
    )


def product_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log over the raw tables, not stored."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return event_log(t.work_items, t.ci_pipelines, t.users, t.namespace_extracts)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def monthly_kpis(events: DataFrame, before: dt.date) -> DataFrame:
    """Users and namespaces active in the last 28 days of each month: in total, by stage and by event.

    A top-level namespace counts as paid or free for a whole month, by the plan of its latest event. Events
    are first reduced to one row per user, namespace and event name; one pass over these gives all levels.
    """
    day = F.to_date("event_created_at")
    active = events.filter(F.col("user_id").isNotNull() & (day > F.date_sub(F.last_day(day), 28)) & (F.last_day(day) < F.lit(before)))
    latest = F.max(F.struct("event_created_at", "event_id", "plan_at_event")).alias("latest")
    keys = ["stage_name", "event_name", "user_id", "top_namespace_id"]
    people = active.groupBy(month_start("event_created_at").alias("activity_month"), *keys).agg(F.count("*").alias("events"), latest)
    plans = people.groupBy(F.col("activity_month").alias("plan_month"), F.col("top_namespace_id").alias("plan_namespace")).agg(F.max("latest").alias("last"))
    plans = plans.withColumn("user_group", F.when(F.col("last.plan_at_event").isin(*PAID_PLANS), "paid").otherwise("free"))
    same = (F.col("activity_month") == F.col("plan_month")) & F.col("top_namespace_id").eqNullSafe(F.col("plan_namespace"))
    levels = {"total": [], "stage": ["stage_name"], "event": ["stage_name", "event_name"]}
    grains = {f"{name}{group}": ["activity_month", *cols, *group.split()] for name, cols in levels.items() for group in ("", " user_group")}
    counted = breakouts(
        people.join(plans, same), grains,
        [F.sum("events").alias("event_count"), F.count_distinct("user_id").alias("users"), F.count_distinct("top_namespace_id").alias("namespaces")],
    )
    return counted.select(
        "activity_month", F.substring_index("breakout", " ", 1).alias("level"), "stage_name", "event_name",
        F.coalesce("user_group", F.lit("total")).alias("user_group"), "event_count", "users", "namespaces",
    )


def retention_by_cohort(events: DataFrame, users: DataFrame) -> DataFrame:
    """For each sign-up month, how many of its users were active in each month since."""
    cohort = users.filter("user_state IS NULL OR user_state <> 'blocked'").select("user_id", month_start("created_at").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    months = events.select("user_id", month_start("event_created_at").alias("active_month")).distinct()
    active = months.join(cohort, "user_id").groupBy("cohort_month", months_apart("active_month", "cohort_month").cast("int").alias("period"))
    share = F.col("active_users") / F.col("cohort_users")
    return active.agg(F.count("*").alias("active_users")).join(sizes, "cohort_month").select(
        "cohort_month", "period", "cohort_users", "active_users", share.alias("retention")
    )


def qualified_leads(events: DataFrame, extracts: DataFrame, members: DataFrame, users: DataFrame) -> DataFrame:
    """Top-level groups that started a trial: the stages they used before paying and the people who joined.

    Groups that paid before their trial, and groups whose owner isn't active, are left out.
    """
    newest = extracts.agg(F.max("uploaded_at")).scalar()
    latest = F.min_by(
        F.struct("owner_id", "created_at", "namespace_type"), F.struct(-F.unix_micros("updated_at"), "owner_id", "created_at", "namespace_type")
    )
    groups = extracts.filter(F.col("uploaded_at") == newest).groupBy("namespace_id").agg(latest.alias("last")).select("namespace_id", "last.*")
    tops = namespace_paths(extracts).filter("namespace_id = ultimate_parent_id").select("namespace_id")
    trials = extracts.filter("plan_name = 'trial'").groupBy("namespace_id").agg(F.min("uploaded_at").alias("trial_seen_at"))
    paid = plan_runs(extracts).filter(F.col("plan_name").isin(*PAID_PLANS)).groupBy("namespace_id").agg(F.min("run_start").alias("paid_at"))
    owners = users.filter("user_state = 'active'").select(F.col("user_id").alias("owner_id"))
    leads = groups.filter("namespace_type = 'Group'").join(owners, "owner_id").join(tops, "namespace_id").join(trials, "namespace_id")
    leads = leads.join(paid, "namespace_id", "left").filter("paid_at IS NULL OR paid_at >= trial_seen_at")

    first, day = F.to_date("created_at"), F.to_date("event_created_at")
    in_time = day.between(first, F.date_add(first, 365)) & (F.col("paid_at").isNull() | (day <= F.to_date("paid_at")))
    free = events.filter(F.col("plan_at_event").isin("free", "trial")).select(F.col("top_namespace_id").alias("namespace_id"), "stage_name", "event_created_at")
    stages = free.join(leads, "namespace_id").filter(in_time).groupBy("namespace_id").agg(F.array_sort(F.collect_set("stage_name")).alias("stages"))
    joined = members.filter("requested_at IS NULL AND user_id IS NOT NULL").select("namespace_id", "user_id").join(leads.select("namespace_id", "owner_id"), "namespace_id")
    people = joined.filter("user_id <> owner_id").groupBy("namespace_id").agg(F.count_distinct("user_id").alias("joined"))
    used = F.coalesce("stages", F.array().cast("array<string>"))
    return leads.join(stages, "namespace_id", "left").join(people, "namespace_id", "left").select(
        "namespace_id", "owner_id", "trial_seen_at", "paid_at", used.alias("stages"), F.size(used).alias("stage_count"),
        (1 + F.coalesce("joined", F.lit(0))).alias("users"),
    )


def usage_segments(events: DataFrame, end: dt.date, days: int = 90, k: int = 5) -> DataFrame:
    """Top-level namespaces in at most ``k`` groups of similar use over the days before ``end``.

    Features are the logarithms of the number of events of each name and of users, scaled alike. K-means starts
    from several seeds, as a single start may end in a poor division; the one with the least spread counts.
    """
    end_at = F.lit(end).cast("timestamp")
    recent = events.filter((F.col("event_created_at") >= end_at - F.make_dt_interval(days=F.lit(days))) & (F.col("event_created_at") < end_at))
    users = recent.groupBy("top_namespace_id", "user_id").agg(*[F.count_if(F.col("event_name") == name).alias(name) for name in STAGES])
    sizes = users.groupBy("top_namespace_id").agg(*[F.sum(name).alias(name) for name in STAGES], F.count("user_id").alias("users"))
    features = [*STAGES, "users"]
    logs = sizes.select("top_namespace_id", sum(map(F.col, STAGES)).alias("events"), F.col("users").alias("people"), *[F.log1p(c).alias(c) for c in features])
    logs = logs.repartitionByRange("top_namespace_id").sortWithinPartitions("top_namespace_id").checkpoint()  # the same order for every start
    stats = logs.agg(*[f(c).alias(f"{name}_{c}") for c in features for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    if stats[0] is None:
        return logs.select("top_namespace_id", "events", F.col("people").alias("users"), F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    scaled = [((F.col(c) - stats[f"mean_{c}"]) / stats[f"spread_{c}"] if stats[f"spread_{c}"] else F.lit(0.0)).alias(c) for c in features]
    points = logs.select("top_namespace_id", "events", "people", *scaled).withColumn("features", array_to_vector(F.array(*features))).persist()
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(points) for seed in range(KMEANS_STARTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    grouped = best.transform(points).withColumnRenamed("prediction", "segment")
    means = grouped.groupBy("segment").agg(*[F.avg(c).alias(f"mean_{c}") for c in features])
    distance = F.sqrt(sum(((F.col(c) - F.col(f"mean_{c}")) ** 2 for c in features), F.lit(0.0)))
    return grouped.join(means, "segment").select("top_namespace_id", "events", F.col("people").alias("users"), "segment", distance.alias("distance"))


def namespace_segmentation(spark: SparkSession, data_dir: str, end: dt.date = REPORT_END) -> DataFrame:
    """Active top-level namespaces in groups with similar product usage."""
    return usage_segments(product_log(spark, data_dir), end)


def product_qualified_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales-ready groups on trial, with the product stages they adopted before paying."""
    t = Tables(spark, data_dir)
    return qualified_leads(product_log(spark, data_dir), t.namespace_extracts, t.members, t.users)


def product_kpi_monthly(spark: SparkSession, data_dir: str, before: dt.date = REPORT_END) -> DataFrame:
    """Monthly active users and namespaces in total, per stage and per event, for all, free and paid namespaces."""
    return monthly_kpis(product_log(spark, data_dir), before)


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of product users by sign-up month."""
    return retention_by_cohort(product_log(spark, data_dir), Tables(spark, data_dir).users)


# ---------------------------------------------------------------------------
# The stored log and the daily activity
# ---------------------------------------------------------------------------

def daily_activity(events: DataFrame) -> DataFrame:
    """Events per day, user, top-level namespace and event name; events without a user are left out."""
    day = F.to_date("event_created_at").alias("event_date")
    return events.filter("user_id IS NOT NULL").groupBy(day, *DAILY_KEYS[1:]).agg(
        F.first("stage_name").alias("stage_name"), F.count("*").alias("event_count")
    ).select(*DAILY_KEYS, "stage_name", "event_count")


def store_log(spark: SparkSession, events: DataFrame, root: str) -> tuple[dict[str, str], DataFrame]:
    """Write the months of the log that are new or changed, then test that no event id repeats.

    Returns the digest of every month and the whole log.
    """
    monthly = events.withColumn("event_month", month_start("event_created_at"))
    months = month_digests(monthly, "event_month")
    table = MonthlyTable(spark, f"{root}/events", "event_month")
    table.add(monthly, months)
    log = table.read(months, monthly)
    assert_key(log, ["event_id"], "product events")
    return months, log


def build_activity(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Bring the stored log and the daily activity up to date and publish both together.

    Only months whose events changed are written. The pointer that readers follow names the months of
    both tables and moves once all are written and tested; before that, what was published stays.
    """
    months, log = store_log(spark, events, root)
    daily = daily_activity(log).withColumn("event_month", month_start("event_date"))
    table = MonthlyTable(spark, f"{root}/daily", "event_month")
    table.add(daily, months)
    HadoopFS(spark).add_pointer(root, json.dumps(months))
    return published_activity(spark, root, daily)


def published_activity(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """The daily activity that was published last."""
    months = json.loads(HadoopFS(spark).read_pointer(root) or "{}")
    return MonthlyTable(spark, f"{root}/daily", "event_month").read(months, like).drop("event_month")


def unify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log of product events, stored by month and tested for unique ids."""
    events = product_log(spark, data_dir)
    return store_log(spark, events, run_folder(spark, "product_events"))[1].select(*EVENT_COLUMNS)


def product_event_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log and its daily roll-up per user and namespace, published together; returns the roll-up."""
    return build_activity(spark, product_log(spark, data_dir), run_folder(spark, "product_activity"))
