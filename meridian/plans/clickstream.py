"""Clickstream: clean tracker events, unpack contexts, page and session models,
funnels, experiment exposures and active-user counts.

Scale notes: the event table is the largest input and one cookie can hold a
large share of it. Jobs therefore aggregate before joining (page views before
sessions, per-cookie conversion times before the exposure join), never sort a
cookie's whole history in one window, and count rolling distinct users from
merged per-user coverage intervals instead of exploding every user-day into
28 copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import month_start
from meridian.functions.events import anchored, context_entries, context_entry, ipv4_number, is_valid_json
from meridian.operators.relational import fill_across_ranges
from meridian.session import run_folder, use_utc
from meridian.sources.tables import Tables
from meridian.sources.versioned import read_back

CLEAN_COLUMNS = [
    "event_id", "app_id", "event", "derived_tstamp", "collector_tstamp", "event_month",
    "domain_userid", "domain_sessionid", "page_url", "contexts",
]


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def split_raw_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine) rows of raw events; both keep every raw column."""
    flagged = flag_raw_events(raw)
    good = flagged.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    bad = flagged.filter(F.col("quarantine_reason").isNotNull())
    return good, bad


def tracked_events(raw: DataFrame) -> DataFrame:
    """Raw events of real use: with an app, and neither from the staging app nor from a test tracker."""
    return raw.filter(
        F.col("app_id").isNotNull()
        & (F.col("app_id") != "staging-app")
        & ~F.coalesce(F.col("v_tracker").startswith("test"), F.lit(False))
    )


def quarantine_reason() -> Column:
    """Why an event can't be used: invalid context JSON, or a blank or unparseable device time; null for good ones."""
    device_time = F.col("dvce_created_tstamp")
    return (
        F.when(F.col("contexts").isNotNull() & ~is_valid_json("contexts"), "invalid_contexts_json")
        .when(F.trim(device_time) == "", "blank_device_time")
        .when(F.try_to_timestamp(device_time).isNull(), "unparseable_device_time")
    )


def flag_raw_events(raw: DataFrame) -> DataFrame:
    """Kept raw events with ``event_month`` and a ``quarantine_reason`` (null for good rows).

    Excluded outright: no app, the staging app, test trackers. Every copy of
    an event id seen more than once among the remaining rows is dropped.
    Bad rows (invalid context JSON, blank or unparseable device time) go to
    quarantine with a reason.
    """
    kept = tracked_events(raw)
    # Only ids are shuffled to find the repeated ones; these are few, so whole events mostly stay where they are.
    repeated = kept.groupBy(F.col("event_id").alias("__repeated")).count().filter("count > 1").select("__repeated")
    single = kept.join(repeated, F.col("event_id").eqNullSafe(F.col("__repeated")), "left_anti")
    return single.withColumn("quarantine_reason", quarantine_reason()).withColumn("event_month", month_start("derived_tstamp"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Good events with every raw column plus ``event_month``."""
    return split_raw_events(raw)[0]


def write_clean_events(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Write clean and quarantined events in one pass, by month; rerunning a month replaces it.

    Both outputs come from one scan and one shuffle and lie together in a folder
    per ``event_month``, told apart by the column ``status``. Dynamic partition
    overwrite replaces only the months present, and of those always both outputs.
    Range partitioning on (month, event id) keeps files per month few while
    still spreading a large month over several tasks.
    """
    flagged = flag_raw_events(raw)
    status = F.when(F.col("quarantine_reason").isNull(), "clean").otherwise("quarantine")
    (
        flagged.withColumn("status", status)
        .repartitionByRange("event_month", "event_id")
        .sortWithinPartitions("event_month", "status")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_month")
        .parquet(f"{root}/events")
    )
    stored = read_back(spark, f"{root}/events", flagged.select(*CLEAN_COLUMNS, status.alias("status")))
    return stored.filter("status = 'clean'").drop("status")


# ---------------------------------------------------------------------------
# Contexts
# ---------------------------------------------------------------------------

def with_contexts(events: DataFrame) -> DataFrame:
    """Add page view, namespace, project, plan, environment, user and experiment fields."""
    entries = context_entries("contexts")
    page = context_entry(entries, "/web_page/")
    app = context_entry(entries, "/app_standard/")
    exp = context_entry(entries, "/experiment/")
    return events.withColumns(
        {
            "page_view_id": page["id"],
            "namespace_id": app["namespace_id"].try_cast("long"),
            "project_id": app["project_id"].try_cast("long"),
            "plan": app["plan"],
            "environment": app["environment"],
            "pseudonymous_user_id": app["user_id"],
            "experiment_name": exp["experiment"],
            "experiment_variant": exp["variant"],
        }
    )


CONTEXT_COLUMNS = [
    "event_id", "page_view_id", "namespace_id", "project_id", "plan", "environment",
    "pseudonymous_user_id", "experiment_name", "experiment_variant",
]


# ---------------------------------------------------------------------------
# Pages
# ---------------------------------------------------------------------------

def url_parameter(url: Column, name: str) -> Column:
    """The value of a query parameter, null if the URL doesn't hold it."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    value = F.regexp_extract(query, rf"(?:^|&){name}=([^&]*)", 1)
    return F.when(query.rlike(rf"(?:^|&){name}="), value)


def page_dimension_rows(urls: DataFrame) -> DataFrame:
    """Host, cleaned path, path groups and UTM parameters per distinct URL."""
    url = F.col("page_url")
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    digits = F.regexp_replace(path, "[0-9]+", ":id")
    clean = F.when(digits.endswith("/") & (digits != "/"), F.expr("substr(__p, 1, length(__p) - 1)")).otherwise(
        digits
    )
    segments = F.filter(F.split(F.col("clean_path"), "/"), lambda s: s != "")

    return (
        urls.select("page_url")
        .distinct()
        .withColumn("__p", digits)
        .select(
            "page_url",
            F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1)).alias("host"),
            clean.alias("clean_path"),
        )
        .select(
            "page_url",
            "host",
            "clean_path",
            F.get(segments, 0).alias("path_group_1"),
            F.get(segments, 1).alias("path_group_2"),
            url_parameter(url, "utm_source").alias("utm_source"),
            url_parameter(url, "utm_medium").alias("utm_medium"),
            url_parameter(url, "utm_campaign").alias("utm_campaign"),
        )
    )


DEFAULT_PAGE_PATTERNS = [  # (substring, category)
    ("/pricing/", "pricing"),
    ("/-/issues/", "plan"),
    ("/-/merge_requests/", "create"),
    ("/-/pipelines/", "verify"),
    ("/-/jobs/", "verify"),
    ("docs.", "docs"),
]


def tag_urls(urls: DataFrame, patterns: Sequence[tuple[str, str]] = DEFAULT_PAGE_PATTERNS) -> DataFrame:
    """Every category whose substring the URL contains, else ['unclassified'].

    The pattern list is a small parameter, so matching is a projection over an
    array of conditions rather than a join against a pattern table.
    """
    url = F.col("page_url")
    hits = F.array_compact(F.array(*[F.when(url.contains(sub), F.lit(cat)) for sub, cat in patterns]))
    cats = F.array_sort(F.array_distinct(hits))
    return urls.select("page_url").distinct().select(
        "page_url", F.when(F.size(cats) > 0, cats).otherwise(F.array(F.lit("unclassified"))).alias("categories")
    )


# ---------------------------------------------------------------------------
# Page views and sessions
# ---------------------------------------------------------------------------

def sessions_from_page_views(events: DataFrame) -> DataFrame:
    """Page views (first event per view) rolled up to one row per session."""
    views = (
        events.filter(F.col("event").isin("page_view", "page_ping") & F.col("page_view_id").isNotNull())
        .groupBy("domain_sessionid", "page_view_id")
        .agg(
            F.min(F.struct("derived_tstamp", "event_id", "page_url", "domain_userid")).alias("first"),
            F.max("derived_tstamp").alias("last_ts"),
        )
    )
    view = ["first.derived_tstamp", "page_view_id", "first.page_url"]
    sessions = views.groupBy("domain_sessionid").agg(
        F.min(F.struct(*view, "first.domain_userid")).alias("first_view"),
        F.max(F.struct(*view)).alias("last_view"),
        F.min("first.derived_tstamp").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.count("*").alias("page_views"),
    )
    return sessions.select(
        "domain_sessionid",
        "first_view.domain_userid",
        "session_start",
        "session_end",
        F.col("page_views").cast("long").alias("page_views"),
        F.col("first_view.page_url").alias("first_page_url"),
        F.col("last_view.page_url").alias("last_page_url"),
        F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000).cast("long").alias(
            "engaged_seconds"
        ),
    )


@dataclass(frozen=True)
class FunnelStep:
    """A funnel step: regex anchored on both ends against ``column``, or a substring."""

    name: str
    column: str
    pattern: str
    substring: bool = False

    def matches(self) -> Column:
        c = F.col(self.column)
        return c.contains(self.pattern) if self.substring else c.rlike(anchored(self.pattern))


DEFAULT_FUNNEL = (
    FunnelStep("pricing", "page_url", ".*/pricing/.*"),
    FunnelStep("plan", "page_url", ".*/plan-[0-9]+/.*"),
    FunnelStep("checkout", "se_category", ".*groups:billings.*"),
    FunnelStep("form", "unstruct_event", "submit_form", substring=True),
)


def session_funnel_rows(events: DataFrame, steps: Sequence[FunnelStep] = DEFAULT_FUNNEL) -> DataFrame:
    """First time each session reached each step; order is not enforced."""
    step_cols = [
        F.min(F.when(F.coalesce(s.matches(), F.lit(False)), F.col("derived_tstamp"))).alias(f"step_{s.name}_at")
        for s in steps
    ]
    agg = events.groupBy("domain_sessionid").agg(*step_cols)
    reached = sum((F.col(f"step_{s.name}_at").isNotNull().cast("int") for s in steps), F.lit(0))
    return agg.withColumn("steps_reached", reached.cast("int")).filter("steps_reached > 0")


# ---------------------------------------------------------------------------
# Counts, shares and experiments
# ---------------------------------------------------------------------------

def structured_counts(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("event") == "struct")
        .groupBy("event_month", "se_category", "se_action")
        .agg(
            F.count("*").alias("events"),
            F.countDistinct("domain_userid").alias("cookies"),
            F.countDistinct("domain_sessionid").alias("sessions"),
        )
    )


def experiment_results(events: DataFrame) -> DataFrame:
    """Exposed and converted cookies per experiment variant.

    A cookie converts when its latest form submission is at or after its first
    exposure, so conversions need one row per cookie, not a join of every
    exposure with every form event.
    """
    exposures = (
        events.filter(F.col("experiment_name").isNotNull() & F.col("experiment_variant").isNotNull())
        .groupBy("domain_userid", "experiment_name")
        .agg(
            F.min_by(
                F.struct("derived_tstamp", "experiment_variant"), F.struct("derived_tstamp", "event_id")
            ).alias("first")
        )
    )
    forms = (
        events.filter(F.coalesce(F.col("unstruct_event").contains("submit_form"), F.lit(False)))
        .groupBy("domain_userid")
        .agg(F.max("derived_tstamp").alias("last_form_at"))
    )
    joined = exposures.join(forms, "domain_userid", "left").select(
        "experiment_name",
        F.col("first.experiment_variant").alias("experiment_variant"),
        F.coalesce(F.col("last_form_at") >= F.col("first.derived_tstamp"), F.lit(False)).alias("converted"),
    )
    return joined.groupBy("experiment_name", "experiment_variant").agg(
        F.count("*").alias("exposed_cookies"),
        F.count_if("converted").alias("converted_cookies"),
    ).withColumn(
        "conversion_rate", F.round(F.col("converted_cookies") / F.col("exposed_cookies"), 6).cast("double")
    )


def namespace_shares(events: DataFrame) -> DataFrame:
    counts = (
        events.filter(F.col("namespace_id").isNotNull())
        .groupBy("namespace_id", "event_month")
        .agg(F.count("*").alias("events"))
    )
    totals = counts.groupBy("event_month").agg(F.sum("events").alias("__total"))
    previous = counts.select(
        "namespace_id",
        F.add_months("event_month", 1).alias("event_month"),
        F.col("events").alias("previous_month_events"),
    )
    w = Window.partitionBy("event_month").orderBy(F.col("events").desc())
    return (
        counts.join(totals, "event_month")
        .join(previous, ["namespace_id", "event_month"], "left")
        .select(
            "namespace_id",
            "event_month",
            "events",
            F.round(F.col("events") / F.col("__total"), 8).cast("double").alias("share"),
            F.dense_rank().over(w).cast("int").alias("events_rank"),
            F.coalesce("previous_month_events", F.lit(0)).cast("long").alias("previous_month_events"),
        )
    )


def adoption_rows(events: DataFrame) -> DataFrame:
    parts = F.split("se_category", ":")
    area = F.when(F.col("se_category") == "groups:billings", F.lit("billings")).otherwise(F.get(parts, 1))
    counted = (
        events.filter((F.col("event") == "struct") & F.col("namespace_id").isNotNull() & F.col("se_category").isNotNull())
        .withColumn("area", area)
        .groupBy("namespace_id", F.col("event_month").alias("activity_month"), "area")
        .agg(F.count("*").alias("events"))
    )
    totals = counted.groupBy("namespace_id", "activity_month").agg(
        F.sum("events").alias("__total"),
        F.min_by("area", F.struct((-F.col("events")).alias("e"), F.col("area").alias("a"))).alias("__dominant"),
    )
    return counted.join(totals, ["namespace_id", "activity_month"]).select(
        "namespace_id",
        "activity_month",
        "area",
        "events",
        F.round(F.col("events") / F.col("__total"), 6).cast("double").alias("share"),
        F.col("area").eqNullSafe(F.col("__dominant")).alias("is_dominant"),
    )


# ---------------------------------------------------------------------------
# Active users
# ---------------------------------------------------------------------------

def production_user_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("pseudonymous_user_id").isNotNull() & (F.col("environment") == "production"))


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and namespaces in the last 28 days of each month, by plan."""
    day = F.to_date("derived_tstamp")
    return (
        production_user_events(events)
        .filter(day >= F.date_sub(F.last_day(day), 27))
        .groupBy(month_start("derived_tstamp").alias("activity_month"), "plan")
        .agg(
            F.countDistinct("pseudonymous_user_id").alias("active_users"),
            F.countDistinct("namespace_id").alias("active_namespaces"),
        )
    )


def rolling_distinct(
    user_days: DataFrame, user: str, day: str, days: int = 28, keys: Sequence[str] = ()
) -> DataFrame:
    """Exact distinct users per day and over trailing ``days``, every day of the span.

    Each user's active days are turned into coverage intervals [d, d + days - 1],
    overlapping intervals are merged (gaps and islands per user), and each
    merged interval adds +1 at its start and -1 after its end. A running sum
    over the calendar gives the trailing distinct count without copying each
    user-day ``days`` times. ``keys`` (for example an app id) split the count.
    """
    k = list(keys)
    ud = user_days.select(*k, F.col(user).alias("u"), F.col(day).alias("d")).distinct()
    w = Window.partitionBy(*k, "u").orderBy("d")
    islands = (
        ud.withColumn("__prev", F.lag("d").over(w))
        .withColumn("__new", F.when(F.col("__prev").isNull() | (F.datediff("d", "__prev") >= days), 1).otherwise(0))
        .withColumn("__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*k, "u", "__island")
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    )
    deltas = islands.select(*k, F.col("lo").alias("day"), F.lit(1).alias("delta")).unionByName(
        islands.select(*k, F.date_add("hi", days).alias("day"), F.lit(-1).alias("delta"))
    ).groupBy(*k, "day").agg(F.sum("delta").alias("delta"))
    daily = ud.groupBy(*k, F.col("d").alias("day")).agg(F.count("*").alias("daily"))
    span = ud.groupBy(*k).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = span.select(*k, F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.partitionBy(*k).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(deltas, [*k, "day"], "left")
        .join(daily, [*k, "day"], "left")
        .select(
            *k,
            F.col("day"),
            F.coalesce("daily", F.lit(0)).cast("long").alias("daily"),
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("rolling"),
        )
    )


def rolling_active_rows(events: DataFrame) -> DataFrame:
    user_days = production_user_events(events).select(
        "pseudonymous_user_id", F.to_date("derived_tstamp").alias("activity_date")
    )
    r = rolling_distinct(user_days, "pseudonymous_user_id", "activity_date")
    return r.select(
        F.col("day").alias("activity_date"),
        F.col("daily").alias("daily_users"),
        F.col("rolling").alias("rolling_28d_users"),
    )


def approx_rolling_cookies(raw: DataFrame, days: int = 28, lg_k: int = 14) -> DataFrame:
    """Approximate trailing distinct cookies per app and day from mergeable sketches.

    One HLL sketch per app and day (partial aggregation, so a hot cookie costs
    nothing extra); each daily sketch is then offered to the ``days`` windows
    that contain it and merged. Only sketches are copied, never events.
    """
    daily = (
        raw.filter(F.col("app_id").isNotNull())
        .groupBy("app_id", F.to_date("derived_tstamp").alias("day"))
        .agg(F.hll_sketch_agg("domain_userid", lg_k).alias("sk"))
    )
    bounds = daily.groupBy("app_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    offered = daily.join(bounds, "app_id").select(
        "app_id",
        "sk",
        F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), F.col("hi")))).alias("activity_date"),
    )
    merged = offered.groupBy("app_id", "activity_date").agg(F.hll_union_agg("sk").alias("sk"))
    calendar = bounds.select("app_id", F.explode(F.sequence("lo", "hi")).alias("activity_date"))
    return calendar.join(merged, ["app_id", "activity_date"], "left").select(
        "app_id",
        "activity_date",
        F.coalesce(F.round(F.hll_sketch_estimate("sk")), F.lit(0)).cast("long").alias("approx_cookies_28d"),
    )


# ---------------------------------------------------------------------------
# Address ranges
# ---------------------------------------------------------------------------

BIN_BITS = 16  # ranges are matched within /16 address blocks


def addresses_to_country(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """Country of the inclusive range containing each distinct address.

    There is no equality key, so both sides are binned by /16 block: a range
    is listed once per block it touches, an address looks up its own block,
    and the range test runs only within the block.
    """
    ips = addresses.select("user_ipaddress").distinct().withColumn("ip_number", ipv4_number("user_ipaddress"))
    binned_ranges = ranges.select(
        "first_ip",
        "last_ip",
        "country",
        F.explode(
            F.sequence(F.shiftright("first_ip", BIN_BITS), F.shiftright("last_ip", BIN_BITS))
        ).alias("__range_bin"),
    )
    matched = ips.withColumn("__bin", F.shiftright("ip_number", BIN_BITS)).join(
        binned_ranges,
        (F.col("__bin") == F.col("__range_bin"))
        & (F.col("ip_number") >= F.col("first_ip"))
        & (F.col("ip_number") <= F.col("last_ip")),
        "left",
    )
    return matched.select("user_ipaddress", "ip_number", "country")


def campaign_sessions(events: DataFrame) -> DataFrame:
    """Sessions with the visitor's last known campaign at their start, and the form submissions it gets credit for.

    A campaign holds from the event that names it until the visitor's next one, across sessions.
    """
    named = F.nullif(url_parameter(F.col("page_url"), "utm_campaign"), F.lit(""))
    rows = events.select(
        "domain_userid", "domain_sessionid", "derived_tstamp", "event_id", F.to_date("derived_tstamp").alias("day"),
        F.coalesce(F.col("unstruct_event").contains("submit_form"), F.lit(False)).alias("submits"),
        F.when(named.isNotNull(), F.struct(named.alias("name"), F.col("derived_tstamp").alias("at"))).alias("campaign"),
    )
    order = ["derived_tstamp", "event_id"]
    carried = fill_across_ranges(rows, ["domain_userid"], "day", order, "campaign")
    first = F.min_by(F.struct("campaign"), F.struct(*order))["campaign"]
    return carried.groupBy("domain_userid", "domain_sessionid").agg(
        F.min("derived_tstamp").alias("session_start"), first["name"].alias("campaign"), first["at"].alias("campaign_at"),
        F.count("*").alias("events"), F.count_if("submits").alias("form_submissions"),
        F.count_if(F.col("submits") & F.col("campaign").isNotNull()).alias("credited_submissions"),
    )


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------

def _clean_with_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return with_contexts(clean_events(Tables(spark, data_dir).raw_events))


def session_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and form submissions credited to the visitor's last known campaign."""
    use_utc(spark)
    return campaign_sessions(clean_events(Tables(spark, data_dir).raw_events))


def clean_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep valid production tracker events, drop every copy of a repeated id, quarantine bad rows; write both by month."""
    use_utc(spark)
    return write_clean_events(spark, Tables(spark, data_dir).raw_events, run_folder(spark, "clean_raw_events"))


def event_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page view, namespace, project, plan, environment, user and experiment fields from each clean event's contexts."""
    return _clean_with_contexts(spark, data_dir).select(*CONTEXT_COLUMNS)


def page_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page URL: host, cleaned path, path groups and UTM parameters."""
    use_utc(spark)
    return page_dimension_rows(Tables(spark, data_dir).raw_events)


def tag_pages_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page URL with every category whose substring it contains, else 'unclassified'."""
    return tag_urls(Tables(spark, data_dir).raw_events)


def page_views_and_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean page views (first event per view) rolled up to one row per session."""
    return sessions_from_page_views(_clean_with_contexts(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time each session reached each purchase-funnel step; order not enforced."""
    use_utc(spark)
    return session_funnel_rows(clean_events(Tables(spark, data_dir).raw_events))


def structured_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly structured events, distinct cookies and sessions by category and action."""
    use_utc(spark)
    return structured_counts(clean_events(Tables(spark, data_dir).raw_events))


def experiment_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposed and converted cookies per experiment and variant."""
    return experiment_results(_clean_with_contexts(spark, data_dir))


def namespace_share_of_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each namespace's monthly share and rank of tracked events, with the previous month's count."""
    return namespace_shares(_clean_with_contexts(spark, data_dir))


def adoption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each namespace's monthly share of activity by product area and its dominant area."""
    return adoption_rows(_clean_with_contexts(spark, data_dir))


def active_users_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and namespaces in each month's last 28 days, by plan."""
    return monthly_active_users(_clean_with_contexts(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily and trailing 28-day distinct users for every day of the span."""
    return rolling_active_rows(_clean_with_contexts(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate trailing 28-day distinct cookies per app and day from merged daily sketches."""
    use_utc(spark)
    return approx_rolling_cookies(Tables(spark, data_dir).raw_events)
