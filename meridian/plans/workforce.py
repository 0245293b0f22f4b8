"""Workforce metrics from HR change rows: headcount, turnover, promotions,
sales ramp status, small-group suppression and the management chain.

Employment spells and point-in-time departments are computed per employee
(each employee has a handful of rows), so every join and window is keyed by
employee and stays small no matter how many employees there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.calendar import month_start
from meridian.operators.graph import resolve_paths
from meridian.session import use_utc
from meridian.sources.tables import Tables

SPAN_START = dt.date(2022, 2, 1)
SPAN_END = dt.date(2024, 1, 31)
STAFF_KEY_EXCLUDED = ("record_id", "uploaded_at")


def dedupe_staff(staff: DataFrame) -> DataFrame:
    """Collapse rows equal in every column but record_id and uploaded_at."""
    content = [c for c in staff.columns if c not in STAFF_KEY_EXCLUDED]
    return staff.groupBy(*content).agg(F.min("record_id").alias("record_id")).withColumn(
        "department_key", F.lower(F.trim("department"))
    )


def employment_spells(rows: DataFrame) -> DataFrame:
    """A Hire or Rehire starts a spell; the next Termination ends it (inclusive)."""
    hires = rows.filter(F.col("change_reason").isin("Hire", "Rehire")).select(
        "employee_id", F.col("effective_date").alias("spell_start"), F.col("record_id").alias("__hr")
    )
    terms = rows.filter(F.col("change_reason") == "Termination").select(
        F.col("employee_id").alias("__e"), F.col("effective_date").alias("__t"), F.col("record_id").alias("__tr")
    )
    after = (F.col("__t") > F.col("spell_start")) | ((F.col("__t") == F.col("spell_start")) & (F.col("__tr") > F.col("__hr")))
    return (
        hires.join(terms, (F.col("employee_id") == F.col("__e")) & after, "left")
        .groupBy("employee_id", "spell_start", "__hr")
        .agg(F.min("__t").alias("spell_end"))
        .drop("__hr")
    )


def attribute_at(points: DataFrame, rows: DataFrame, date_col: str, attrs: dict[str, str]) -> DataFrame:
    """Attach each employee's attributes from their latest row on or before ``date_col``."""
    r = rows.select(
        F.col("employee_id").alias("__e"),
        F.col("effective_date").alias("__d"),
        F.col("record_id").alias("__r"),
        *[F.col(src).alias(f"__a_{name}") for name, src in attrs.items()],
    )
    keys = points.columns
    joined = points.join(r, (F.col("employee_id") == F.col("__e")) & (F.col("__d") <= F.col(date_col)), "left")
    order = F.struct("__d", "__r")
    return joined.groupBy(*keys).agg(
        *[F.max_by(F.col(f"__a_{name}"), order).alias(name) for name in attrs]
    )


def staff_span(staff: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last day of the months that the staff history covers."""
    first, last = staff.agg(F.trunc(F.min("hire_date"), "month"), F.last_day(F.max("effective_date"))).first()
    return first or SPAN_START, last or SPAN_END


def headcount(staff: DataFrame, split_country: bool = False, span: tuple[dt.date, dt.date] = (SPAN_START, SPAN_END)) -> DataFrame:
    """Monthly start, end and average headcount, hires and separations by department, from the first to the last day of ``span``."""
    rows = dedupe_staff(staff)
    spells = employment_spells(rows)
    lo, hi = map(F.lit, span)
    overlapping = spells.filter((F.col("spell_start") <= hi) & (F.col("spell_end").isNull() | (F.col("spell_end") >= lo)))
    months = overlapping.select(
        "employee_id",
        "spell_start",
        "spell_end",
        F.explode(
            F.sequence(
                month_start(F.greatest(F.col("spell_start"), lo)),
                month_start(F.least(F.coalesce(F.col("spell_end"), hi), hi)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    def in_spell(day: Column) -> Column:
        return (F.col("spell_start") <= day) & (F.col("spell_end").isNull() | (F.col("spell_end") >= day))

    def point(measure: str, day: Column) -> Column:
        return F.struct(F.lit(measure).alias("measure"), day.alias("day"))

    # Every employee who counts somewhere, with the day that decides on the department: one lookup serves all.
    first, last = F.col("month"), F.last_day("month")
    present = F.array(F.when(in_spell(first), point("start_headcount", first)), F.when(in_spell(last), point("end_headcount", last)))
    moved = F.array(point("hires", F.col("spell_start")), point("separations", F.col("spell_end")))
    changes = spells.select("employee_id", F.inline(moved)).filter(F.col("day").between(lo, hi)).select("employee_id", month_start("day").alias("month"), "measure", "day")
    stays = months.select("employee_id", "month", F.inline(F.filter(present, lambda x: x.isNotNull())))
    points = stays.unionByName(changes).distinct()
    placed = attribute_at(points, rows, "day", {"department": "department_key"})
    keys = ["department", "month"]
    if split_country:
        # The country is that of the month's last day for every measure; it isn't known yet at the month's start.
        placed = placed.filter("measure <> 'start_headcount'")
        country = attribute_at(_month_end_points(placed), rows, "day", {"country": "country"}).drop("day")
        placed, keys = placed.join(country, ["employee_id", "month"], "left"), [*keys, "country"]
    measures = ["start_headcount", "end_headcount", "hires", "separations"]
    out = placed.groupBy(*keys).agg(*[F.count_if(F.col("measure") == m).alias(m) for m in measures])
    if not split_country:
        every_month = F.explode(F.sequence(month_start(lo), month_start(hi), F.expr("INTERVAL 1 MONTH"))).alias("month")
        grid = rows.select(F.col("department_key").alias("department")).distinct().select("department", every_month)
        out = grid.join(out, keys, "left").fillna(0, measures)
    return out.select(*keys, *measures, ((F.col("start_headcount") + F.col("end_headcount")) / 2).cast("double").alias("average_headcount"))


def _month_end_points(points: DataFrame) -> DataFrame:
    return points.select("employee_id", "month", F.last_day("month").alias("day")).distinct()


def rolling_retention(hc: DataFrame, months: int = 12) -> DataFrame:
    w = Window.partitionBy("department").orderBy("month").rowsBetween(-(months - 1), 0)
    sep = F.sum("separations").over(w)
    avg = F.avg("average_headcount").over(w)
    out = hc.select("department", "month", sep.cast("long").alias("separations_12m"), avg.alias("__avg"))
    retention = F.when(
        (F.col("__avg") != 0) & (F.col("separations_12m") <= F.col("__avg")),
        F.round(1 - F.col("separations_12m") / F.col("__avg"), 4),
    )
    return out.select(
        "department",
        "month",
        "separations_12m",
        F.round("__avg", 4).cast("double").alias("average_headcount_12m"),
        retention.cast("double").alias("retention"),
    )


def promotion_rows(staff: DataFrame) -> DataFrame:
    rows = dedupe_staff(staff)
    w = Window.partitionBy("employee_id").orderBy("effective_date", "record_id")
    with_prev = rows.select(
        "*",
        F.lag("pay_amount").over(w).alias("__prev_pay"),
        F.lag("pay_currency").over(w).alias("__prev_cur"),
    ).filter(F.col("change_reason") == "Promotion")
    prev = F.when(F.col("__prev_cur") == F.col("pay_currency"), F.col("__prev_pay"))
    inc = F.col("pay_amount") - prev
    return with_prev.select(
        "employee_id",
        "effective_date",
        "division",
        prev.cast("decimal(18,2)").alias("previous_pay"),
        F.col("pay_amount").cast("decimal(18,2)").alias("new_pay"),
        inc.cast("decimal(18,2)").alias("pay_increase"),
        F.when(prev != 0, F.round(inc / prev, 4)).cast("double").alias("pay_increase_pct"),
    )


def ramp_days(staff: DataFrame) -> DataFrame:
    starts = staff.filter(
        (F.col("division") == "Sales") & F.col("change_reason").isin("Hire", "Rehire")
    ).select("employee_id", F.col("effective_date").alias("spell_start")).distinct()
    terms = staff.filter(F.col("change_reason") == "Termination").select(
        F.col("employee_id").alias("__e"), F.col("effective_date").alias("__t")
    )
    spells = (
        starts.join(terms, (F.col("employee_id") == F.col("__e")) & (F.col("__t") >= F.col("spell_start")), "left")
        .groupBy("employee_id", "spell_start")
        .agg(F.min("__t").alias("__term"))
    )
    last = F.coalesce(F.date_sub("__term", 1), F.lit(SPAN_END))
    first = F.greatest(F.col("spell_start"), F.lit(SPAN_START))
    last = F.least(last, F.lit(SPAN_END))
    ramp_end = F.when(
        F.dayofmonth("spell_start") < 14, F.last_day(F.add_months("spell_start", 2))
    ).otherwise(F.last_day(F.add_months("spell_start", 3)))
    days = spells.filter(last >= first).select(
        "employee_id", "spell_start", ramp_end.alias("__ramp_end"), F.explode(F.sequence(first, last)).alias("day")
    )
    latest = days.groupBy("employee_id", "day").agg(F.max_by(F.struct("spell_start", "__ramp_end"), "spell_start").alias("s"))
    return latest.select(
        "employee_id",
        "day",
        F.when(F.col("day") <= F.col("s.__ramp_end"), "Ramping").otherwise("Active").alias("status"),
        F.col("s.spell_start").alias("spell_start"),
    )


def suppressed_headcount(staff: DataFrame, min_group: int = 5, min_measure: int = 4) -> DataFrame:
    split = headcount(staff, split_country=True)
    small = F.col("end_headcount") < min_group
    relabelled = split.withColumn("country", F.when(small, F.lit("Other")).otherwise(F.col("country")))
    merged = relabelled.groupBy("month", "department", "country").agg(
        *[F.sum(m).alias(m) for m in ("end_headcount", "hires", "separations")]
    )
    return merged.select(
        "month",
        "department",
        "country",
        *[F.when(F.col(m) >= min_measure, F.col(m)).cast("long").alias(m) for m in ("end_headcount", "hires", "separations")],
    )


def management_chain(staff: DataFrame) -> DataFrame:
    w = Window.partitionBy("employee_id").orderBy(F.col("effective_date").desc(), F.col("record_id").desc())
    latest = staff.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    active = latest.filter(F.col("employment_status") == "Active").select("employee_id", "manager_id")
    paths = resolve_paths(active, "employee_id", "manager_id")
    direct = active.filter(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("id")).agg(
        F.count("*").alias("direct_reports")
    )
    total = (
        paths.select("id", F.explode("path").alias("ancestor"))
        .filter(F.col("ancestor") != F.col("id"))
        .groupBy(F.col("ancestor").alias("id"))
        .agg(F.countDistinct("id").alias("total_reports"))
    )
    return (
        paths.join(direct, "id", "left")
        .join(total, "id", "left")
        .select(
            F.col("id").alias("employee_id"),
            F.col("root").alias("top_manager_id"),
            F.size("path").cast("int").alias("layer"),
            F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
            F.coalesce("total_reports", F.lit(0)).cast("long").alias("total_reports"),
        )
    )


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------

def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, data_dir).staff_history


def headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly start, end and average headcount, hires and separations by department."""
    hc = headcount(_staff(spark, data_dir))
    return hc.select(
        "department", "month", "start_headcount", "end_headcount", "average_headcount", "hires", "separations"
    )


def rolling_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month rolling retention per department."""
    return rolling_retention(headcount(_staff(spark, data_dir)))


def promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay change at each promotion against the previous pay in the same currency."""
    return promotion_rows(_staff(spark, data_dir))


def ramp_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Ramping or Active status of each sales representative."""
    return ramp_days(_staff(spark, data_dir))


def suppress_small_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department headcount by country with small groups relabelled and small measures blanked."""
    return suppressed_headcount(_staff(spark, data_dir))


def manager_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting chain, layer and direct and total reports of each current employee."""
    return management_chain(_staff(spark, data_dir))
