"""The feed of people to the marketing platform."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.calendar import instant
from meridian.operators.checks import assert_key
from meridian.plans.namespaces import namespace_paths, plan_runs
from meridian.plans.people import golden_records
from meridian.session import run_folder, use_utc
from meridian.sources.tables import Tables
from meridian.sources.versioned import VersionedTable

REACHABLE = r"^[a-z0-9.+_%-]+@[a-z0-9.-]+\.[a-z]+$"
PAID_PLANS = ("premium", "ultimate")
OWNER_ACCESS = 50
AS_OF = dt.datetime(2024, 2, 1)


def marketing_records(contacts: DataFrame, users: DataFrame, members: DataFrame, extracts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One record per person with a usable e-mail address: name, country, consent, and the plans they have access to."""
    people = golden_records(contacts).filter(F.col("email_key").rlike(REACHABLE))
    addresses = contacts.select(F.col("record_id").alias("contact_record_id"), F.lower(F.trim("email")).alias("email_key")).filter("email_key IS NOT NULL")
    known = users.join(addresses, "contact_record_id").select("user_id", "email_key")
    current = plan_runs(extracts).filter("run_end IS NULL").select(F.col("namespace_id").alias("ultimate_parent_id"), "plan_name")
    plans = namespace_paths(extracts).select("namespace_id", "ultimate_parent_id").join(current, "ultimate_parent_id", "left")
    valid = members.filter(F.col("requested_at").isNull() & (F.col("expires_at").isNull() | (F.col("expires_at") > instant(as_of))))
    access = valid.select("user_id", "namespace_id", "access_level").join(plans, "namespace_id").join(known, "user_id")
    plan = F.coalesce("plan_name", F.lit("free"))
    per_person = access.groupBy("email_key").agg(
        F.array_sort(F.collect_set(plan)).alias("member_plans"),
        F.array_sort(F.collect_set(F.when(F.col("access_level") == OWNER_ACCESS, plan))).alias("owner_plans"),
    )
    counts = known.groupBy("email_key").agg(F.count("*").alias("users"))
    none = F.array().cast("array<string>")
    joined = people.join(counts, "email_key", "left").join(per_person, "email_key", "left").withColumn("member_plans", F.coalesce("member_plans", none))
    return joined.select(
        "email_key", "first_name", F.coalesce("last_name", F.lit("Unknown")).alias("last_name"), "country",
        F.coalesce("is_opted_in", F.lit(False)).alias("is_opted_in"), F.coalesce("users", F.lit(0)).alias("users"),
        "member_plans", F.coalesce("owner_plans", none).alias("owner_plans"),
        F.arrays_overlap("member_plans", F.array(*map(F.lit, PAID_PLANS))).alias("is_paid_tier"),
    )


def send_changes(records: DataFrame, sent: VersionedTable) -> DataFrame:
    """The records that are new or differ from what ``sent`` holds for the person; ``sent`` is brought up to date.

    It keeps the last record of everyone ever sent, with a mark on those of this run, and is published only if
    no address repeats.
    """
    before, columns = sent.read(), records.columns
    marked = records.withColumn("is_new", F.lit(True))
    if before is not None:
        old = before.select(*columns)
        same = old.select("email_key", F.xxhash64(*columns).alias("digest"), F.lit(False).alias("changed"))
        now = records.withColumn("digest", F.xxhash64(*columns)).join(same, ["email_key", "digest"], "left")
        marked = now.select(*columns, F.coalesce("changed", F.lit(True)).alias("is_new"))
        marked = marked.unionByName(old.join(records, "email_key", "left_anti").withColumn("is_new", F.lit(False)))
    version = sent.write(marked)
    written = sent.read(version)
    assert_key(written, ["email_key"], "marketing feed")
    sent.publish(version)
    return written.filter("is_new").select(*columns)


def marketing_contact_feed(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """People for the marketing platform with their product access and plans; only new and changed ones are sent."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    records = marketing_records(t.contacts, t.users, t.members, t.namespace_extracts, as_of)
    return send_changes(records, VersionedTable(spark, run_folder(spark, "marketing_feed")))
