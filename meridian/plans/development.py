"""Activity of development teams: CI jobs by owner and runner, merge requests, and who works with whom."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import instant, month_start
from meridian.functions.text import all_matches
from meridian.operators.relational import top
from meridian.plans.namespaces import namespace_paths
from meridian.session import use_utc
from meridian.sources.tables import Tables

UNKNOWN = -1
MENTION = r"@([^\s,]*)"
REMOVAL = "unassigned "
NAMED = r"@([^\s,@]*)"
TASK = r"[-+*.0-9] \[[%s]\]"
REPORT_END = dt.datetime(2024, 2, 1)


def job_totals(pipelines: DataFrame, extracts: DataFrame, users: DataFrame) -> DataFrame:
    """Number and seconds of finished jobs by start month, owning namespace, user and runner.

    Namespaces that the newest extract does not hold, unknown users and deleted runners are -1.
    Jobs are summed before they meet the namespaces and users, so a namespace with very
    many jobs sends few rows on.
    """
    keys = ["report_month", "namespace_id", "user_id", "runner_id", "is_shared_runner"]
    jobs = pipelines.select("namespace_id", "user_id", F.explode("jobs").alias("job")).filter(
        "job.started_at IS NOT NULL AND job.finished_at IS NOT NULL"
    )
    runner = F.when(F.col("job.runner_type").isNotNull(), F.col("job.runner_id"))
    totals = jobs.groupBy(
        month_start("job.started_at").alias("report_month"), "namespace_id", "user_id",
        F.coalesce(runner, F.lit(UNKNOWN)).cast("long").alias("runner_id"),
        F.coalesce(F.col("job.runner_type") == 1, F.lit(False)).alias("is_shared_runner"),
    ).agg(
        F.count("*").alias("jobs"),
        F.sum(F.unix_seconds("job.finished_at") - F.unix_seconds("job.started_at")).alias("duration_seconds"),
    )
    newest = extracts.agg(F.max("uploaded_at")).scalar()
    namespaces = extracts.filter(F.col("uploaded_at") == newest).select(F.col("namespace_id").alias("known_namespace")).distinct()
    people = users.select(F.col("user_id").alias("known_user")).distinct()
    known = totals.join(namespaces, F.col("namespace_id") == F.col("known_namespace"), "left").join(
        people, F.col("user_id") == F.col("known_user"), "left"
    )
    named = known.withColumn("namespace_id", F.coalesce("known_namespace", F.lit(UNKNOWN)).cast("long")).withColumn(
        "user_id", F.coalesce("known_user", F.lit(UNKNOWN)).cast("long")
    )
    return named.groupBy(keys).agg(F.sum("jobs").alias("jobs"), F.sum("duration_seconds").alias("duration_seconds"))


def assignments(items: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user whom a merge request's system note assigns, unassigns or reassigns.

    Users who are blocked, or whom a blocked user assigned, are left out. ``rank_in_event`` is the
    place among all mentions of the same event in the note.
    """
    note = F.col("note.note")
    notes = (
        items.filter("item_type = 'MergeRequest'").select("work_item_id", F.explode("notes").alias("note"))
        .filter(F.col("note.is_system") & (note.startswith("assigned to") | note.startswith("unassigned") | note.startswith("Reassigned")))
    )
    first = F.substring_index(note, REMOVAL, 1)
    again = note.startswith("Reassigned")

    def mentions(event: str, text: Column) -> Column:
        names = F.regexp_extract_all(text, F.lit(MENTION), F.lit(1))
        return F.transform(names, lambda name, i: F.struct(F.lit(event).alias("event"), name.alias("name"), i.alias("rank")))

    removed = F.substring(note, F.length(first) + len(REMOVAL) + 1, F.length(note))
    found = F.when(again, mentions("reassigned", note)).otherwise(F.concat(mentions("assigned", first), mentions("unassigned", removed)))
    blocked = users.filter("user_state = 'blocked'").select(F.col("user_id").alias("note_author_id"))
    active = users.filter("user_state IS NULL OR user_state <> 'blocked'").select(F.col("user_id").alias("event_user_id"), F.col("user_name").alias("name"))
    rows = notes.select(
        F.col("work_item_id").alias("merge_request_id"), F.col("note.note_id").alias("note_id"), F.col("note.author_id").alias("note_author_id"),
        F.col("note.created_at").alias("note_created_at"), F.inline(found).alias("event", "name", "rank_in_event"),
    )
    return rows.join(blocked, "note_author_id", "left_anti").join(active, "name").select(
        "merge_request_id", "note_id", "note_author_id", "note_created_at", "event", "event_user_id", "rank_in_event"
    )


def merge_request_report(items: DataFrame, users: DataFrame) -> DataFrame:
    """Hours to merge, labels and checklist progress of every merge request, without those of blocked users.

    Hours count from the full hour of creation to the full hour of the merge.
    """
    blocked = users.filter("user_state = 'blocked'").select(F.col("user_id").alias("author_id"))
    known = F.filter("labels", lambda x: x.isNotNull())
    labels = F.coalesce(F.array_sort(F.array_distinct(F.transform(known, F.lower))), F.array().cast("array<string>"))

    def hour(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / 3600)

    text = F.coalesce("description", F.lit(""))
    return items.filter("item_type = 'MergeRequest'").join(blocked, "author_id", "left_anti").select(
        F.col("work_item_id").alias("merge_request_id"), "project_id", "author_id",
        (hour("merged_at") - hour("created_at")).alias("hours_to_merge"),
        F.array_join(labels, "|").alias("labels"),
        F.array_contains(labels, "community contribution").alias("is_community_contribution"),
        F.regexp_count(text, F.lit(TASK % " xX")).cast("long").alias("total_tasks"),
        F.regexp_count(text, F.lit(TASK % "xX")).cast("long").alias("completed_tasks"),
    )


def mentions(items: DataFrame, users: DataFrame) -> DataFrame:
    """Comments in which each author names each user, the work items they belong to, and the first and last time."""
    notes = items.select("work_item_id", F.explode("notes").alias("note")).filter("NOT note.is_system")
    names = F.transform(all_matches("note.note", NAMED, 1), lambda name: F.rtrim(name, F.lit(".:;!?)")))
    people = users.select(F.col("user_id").alias("mentioned_user_id"), F.col("user_name").alias("name"))
    at = F.col("note.created_at").alias("at")
    found = notes.select("work_item_id", F.col("note.author_id").alias("author_id"), at, F.explode(F.array_distinct(names)).alias("name"))
    per_item = found.join(people, "name").groupBy("author_id", "mentioned_user_id", "work_item_id").agg(
        F.count("*").alias("comments"), F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    return per_item.groupBy("author_id", "mentioned_user_id").agg(
        F.sum("comments").alias("comments"), F.count("*").alias("work_items"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def ci_time_by_namespace(pipelines: DataFrame, extracts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Seconds, number and users of the jobs started in a period, by top-level namespace, with the share of all seconds."""
    jobs = pipelines.select("namespace_id", "user_id", F.explode("jobs").alias("job")).filter(
        (F.col("job.started_at") >= instant(start)) & (F.col("job.started_at") < instant(end)) & F.col("job.finished_at").isNotNull()
    )
    seconds = F.sum(F.unix_seconds("job.finished_at") - F.unix_seconds("job.started_at")).alias("job_seconds")
    by_user = jobs.groupBy("namespace_id", "user_id").agg(seconds, F.count("*").alias("jobs"))
    tops = namespace_paths(extracts).select("namespace_id", "ultimate_parent_id")
    top = F.coalesce("ultimate_parent_id", "namespace_id").alias("top_namespace_id")
    totals = by_user.join(tops, "namespace_id", "left").groupBy(top).agg(
        F.sum("job_seconds").alias("job_seconds"), F.sum("jobs").alias("jobs"), F.count_distinct("user_id").alias("users")
    )
    everything = by_user.agg(F.sum("job_seconds")).scalar()
    return totals.withColumn("share", F.try_divide("job_seconds", everything))


def running_jobs(pipelines: DataFrame) -> DataFrame:
    """Peak and total load of CI jobs by full hour and runner type.

    Jobs are cut at the hours they run through. Within an hour, starts count up and ends count down in order of
    time, so no job is compared with another, and jobs that start or end together are summed first.
    """
    jobs = pipelines.select(F.explode("jobs").alias("job")).select("job.runner_type", "job.started_at", "job.finished_at").filter("started_at < finished_at")
    tick = F.expr("INTERVAL 1 MICROSECOND")
    hours = F.sequence(F.date_trunc("hour", "started_at"), F.date_trunc("hour", F.col("finished_at") - tick), F.expr("INTERVAL 1 HOUR"))
    parts = jobs.withColumn("hour_start", F.explode(hours)).select(
        "hour_start", "runner_type", F.greatest("started_at", "hour_start").alias("start"),
        F.least(F.col("finished_at"), F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("finish"),
    )
    keys = ["hour_start", "runner_type"]
    seconds = (F.unix_micros("finish") - F.unix_micros("start")) / 1e6
    changes = parts.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), seconds.alias("seconds")),
                F.struct(F.col("finish").alias("at"), F.lit(-1).alias("change"), F.lit(0.0).alias("seconds")),
            )
        ),
    )
    moments = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("jobs"), F.sum("seconds").alias("seconds"))
    so_far = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return moments.withColumn("running", F.sum("change").over(so_far)).groupBy(*keys).agg(
        F.max("running").alias("peak_jobs"), F.sum("jobs").alias("jobs"), F.sum("seconds").alias("running_seconds")
    )


def job_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly seconds of finished CI jobs by namespace, user and runner, for runner cost and capacity."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return job_totals(t.ci_pipelines, t.namespace_extracts, t.users)


def assignment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments of users to merge requests, from the system notes that record them."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return assignments(t.work_items, t.users)


def change_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge request report: hours to merge, labels, community contributions and finished checklist items."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return merge_request_report(t.work_items, t.users)


def mention_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who names whom in comments on issues and merge requests."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return mentions(t.work_items, t.users)


def runner_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly peak and total load of CI jobs per runner type, for sizing runner fleets."""
    use_utc(spark)
    return running_jobs(Tables(spark, data_dir).ci_pipelines)


def top_ci_consumers(spark: SparkSession, data_dir: str, end: dt.datetime = REPORT_END, days: int = 30, n: int = 100) -> DataFrame:
    """The ``n`` top-level namespaces with the most CI time in the days before ``end``."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    totals = ci_time_by_namespace(t.ci_pipelines, t.namespace_extracts, end - dt.timedelta(days=days), end)
    most = top(totals, [F.col("job_seconds").desc(), F.col("top_namespace_id")], n)
    return most.select("position", "top_namespace_id", "job_seconds", "jobs", "users", "share")
