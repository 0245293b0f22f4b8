"""Mix sources to target weights, each cut at its exact budget of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.shared import read_table, stored

#: About this many documents share one range of random keys, the unit that one task sorts.
DOCS_PER_RANGE = 1_000
SEED = 7


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row of words (``size``) per document.

    Sources in code point order, null last, take the weights in turn and share ``share`` times all
    words by them. No source gives more than ``epochs`` times its words; what it cannot give goes to
    the others by weight. So each target is the smaller of that limit and ``level * weight`` for one
    common level. Sources fill up in order of limit over weight, and running sums in that order give
    the level.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fills_at", "place")
    listed = F.array(*[F.lit(float(w)) for w in weights])
    totals = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", listed[(F.col("place") - 1) % len(weights)])
        .withColumn("limit", epochs * F.col("source_size").cast("double"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
    )
    before, everyone = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (share * F.sum("source_size").over(everyone) - full) / weight_left
    levels = totals.withColumn("level", F.when(level <= F.col("fills_at"), level))
    common = F.coalesce(F.min_by("level", F.when(F.col("level").isNotNull(), F.struct("fills_at", "place"))).over(everyone), F.lit(float("inf")))
    return levels.select("source", "source_size", F.least("limit", common * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, epochs: int = 2) -> DataFrame:
    """How many words of each document a mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. A word is a run of
    characters other than ASCII white space. Documents of a source get hash-random keys; in key order
    the mix takes them as often as the target holds the source's whole size, and once more until the
    rest of the target is used up. The document at the cut gives only the words that are still
    needed, so each source meets its target to the word. Running sums are taken inside ranges of
    keys and over the ranges' totals, never over a whole source.

    Null and empty texts have size 0 and give nothing; a null source is a source of its own. Repeated
    rows are documents of their own, in either order alike. An empty table gives an empty result. The
    same rows always give the same mix.
    """
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = stored(docs.select("doc_id", F.col("source").cast("string"), size.cast("long").alias("size")), "sizes")
    rows = sizes.count()
    ranges = max(1, rows // DOCS_PER_RANGE)
    keyed = sizes.withColumn("key", F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(SEED)), 11))
    keyed = keyed.withColumn("range", F.floor(F.col("key") / F.lit(2.0**53) * ranges))
    totals = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).alias("s")
    targets = source_targets(sizes, weights, share, epochs).alias("t")
    budget, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    plan = starts.join(targets, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "range", "range_start", "source_size", "target", F.floor(budget / whole).alias("epochs"), (budget % whole).alias("rest")
    )
    k, p = keyed.alias("k"), plan.alias("p")
    placed = k.join(p, F.col("k.source").eqNullSafe(F.col("p.source")) & (F.col("k.range") == F.col("p.range")))
    in_order = Window.partitionBy("k.source", "k.range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("range_start") + F.sum("size").over(in_order) - F.col("size")
    again = F.least("size", F.greatest(F.lit(0), F.col("rest") - start))
    return placed.select(
        "doc_id", F.col("k.source").alias("source"), "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + again).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of the mix with the columns of ``docs``: a document appears once per epoch that takes it.

    Texts stay whole, so the document at a source's cut may exceed the budget by part of its words.
    ``settings`` are those of :func:`mix_sources`. Every row counts by itself, whether its id is null,
    repeated or its own.
    """
    rows = stored(docs.withColumn("mix_row", F.monotonically_increasing_id()), "mix-rows")
    taken = mix_sources(rows.select(F.col("mix_row").alias("doc_id"), "text", "source"), **settings).filter("taken > 0")
    copies = taken.select(F.col("doc_id").alias("mix_row"), F.ceil(F.col("taken") / F.col("size")).alias("copies"))
    repeated = rows.join(copies, "mix_row").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


def mix_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix at 150 % of the corpus takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents"))
