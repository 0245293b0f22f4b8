"""Near-duplicate texts: min-hash banding, signature checks, exact confirmation, connected components.

The job never forms all pairs of a group. Texts with equal shingle sets collapse into one
representative first. In each bucket of a band, the member that shares buckets with the most others
becomes the hub, and every member is compared with it. Only members that miss the threshold against
their hub are then compared with the hub's other members, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.components import LocalParts, connected_components
from meridian.llm.shared import read_table, small_batches, stored
from meridian.llm.sketches import MinHasher, set_key, shingle_set

#: 32 bands of 6 minima: a pair at similarity 0.8 shares no bucket with a chance of 6 in 100,000.
BANDS, ROWS = 32, 6
#: Signatures of a pair at similarity 0.8 agree in less than this share with a chance below 1 in a million.
LEAST_AGREEMENT = 0.65
#: A block of texts that one task compares holds about this many differing shingles.
BLOCK_SHINGLES = 1_000_000


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(BANDS, ROWS)
        for batch in batches:
            sizes, keys, bands, minima = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                least = hasher.minima(shingles)
                minima.append((least >> np.uint32(16)).astype(np.uint16).tobytes())
                bands.append(hasher.band_keys(least))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(minima, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "minima"],
            )

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, minima binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _stars(representatives: DataFrame) -> DataFrame:
    """``member``, ``hub`` and whether a bucket holds more than these two, for every bucket with company."""
    rows = representatives.select("rep", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    rows = stored(rows.join(sizes, "band"), "buckets")
    company = rows.groupBy("rep").agg(F.sum("size").alias("company"))
    hubs = rows.join(company, "rep").groupBy("band").agg(F.max_by("rep", F.struct("company", -F.col("rep"))).alias("hub"))
    return (
        rows.join(hubs, "band")
        .groupBy(F.col("rep").alias("member"), "hub")
        .agg((F.max("size") > 2).alias("crowded"))
        .filter("member <> hub")
    )


def _likely(stars: DataFrame, representatives: DataFrame) -> DataFrame:
    """Drop lone pairs whose signatures agree too little for the threshold."""
    minima = representatives.select("rep", "minima")
    pairs = stars.join(minima.withColumnsRenamed({"rep": "member", "minima": "m1"}), "member").join(
        minima.withColumnsRenamed({"rep": "hub", "minima": "m2"}), "hub"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, BANDS * ROWS) for i in (3, 4)
            ]
            near = (rows[0] == rows[1]).mean(axis=1) >= LEAST_AGREEMENT
            near |= batch.column(2).to_numpy(zero_copy_only=False)
            yield batch.select([0, 1]).filter(pa.array(near))

    return pairs.select("member", "hub", "crowded", "m1", "m2").mapInArrow(run, "member long, hub long").distinct()


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the representatives in ``wanted`` (``rep``, ``set_key``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, width) for text in batch.column(1).to_pylist()]
            right = pa.array([set_key(s) == k for s, k in zip(found, batch.column(2).to_pylist(), strict=True)])
            sets = pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), sets], ["rep", "set_key", "shingles"]).filter(right)

    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string"))
    found = texts.join(wanted, "rep").mapInArrow(run, "rep long, set_key binary, shingles binary")
    return found.dropDuplicates(["rep", "set_key"]).drop("set_key")


def _against_hub(percent: int):
    """Compare members with their hub: the shingles in which they differ, and whether they are linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ, sizes, linked = [], [], []
            for own, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                a, b = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
                apart = np.setxor1d(a, b, assume_unique=True)
                total = len(a) + len(b)
                differ.append(apart.tobytes())
                sizes.append(len(a))
                linked.append(100 * (total - len(apart)) >= percent * (total + len(apart)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(differ, pa.binary()), pa.array(linked)],
                ["member", "hub", "size", "differ", "linked"],
            )

    return run


def _block_links(percent: int):
    """Links of a block's open members (not linked to the hub) with all members of the block.

    Two texts differ in exactly the shingles in which one of them, but not both, differs from the
    hub, so counts over these short differences give exact similarities. A link is reported only if
    it joins parts that earlier links of the block had not joined yet.
    """

    def run(table: pa.Table) -> pa.Table:
        ids, node = np.unique(table["member"].to_numpy(), return_inverse=True)
        sizes, is_open = table["size"].to_numpy(), table["open"].to_numpy()
        apart = [np.frombuffer(x, np.uint64) for x in table["differ"].to_pylist()]
        lengths = np.array([len(x) for x in apart], np.int64)
        others = np.flatnonzero(~is_open)
        parts, with_hub = LocalParts(len(ids)), node[table["linked"].to_numpy()]
        if len(with_hub):
            parts.join(with_hub[0], with_hub)
        values = np.concatenate([np.empty(0, np.uint64), *(apart[i] for i in others)])
        order = np.argsort(values, kind="stable")
        owner, values = np.repeat(np.arange(len(others)), lengths[others])[order], values[order]
        links: list[tuple[int, int]] = []
        for i in np.flatnonzero(is_open):
            first, last = np.searchsorted(values, apart[i], "left"), np.searchsorted(values, apart[i], "right")
            spans = last - first
            at = np.arange(spans.sum()) + np.repeat(first - np.cumsum(spans) + spans, spans)
            gap = lengths[i] + lengths[others] - 2 * np.bincount(owner[at], minlength=len(others))
            total = sizes[i] + sizes[others]
            near = node[others[100 * (total - gap) >= percent * (total + gap)]]
            links += [(int(ids[node[i]]), int(ids[k])) for k in parts.join(node[i], near)]
        return pa.table([pa.array(x, pa.int64()) for x in (list(zip(*links, strict=True)) or [[], []])], ["a", "b"])

    return run


def _own_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("member"), F.col(blocks))


def _every_block(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _cross_links(compared: DataFrame, percent: int) -> DataFrame:
    """Links between members of one hub of which at least one is not linked to the hub itself."""
    weight = F.octet_length("differ") / 8 + 1
    groups = compared.groupBy("hub").agg(
        F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("blocks"),
        F.ceil(F.sum(F.when(~F.col("linked"), weight)) / BLOCK_SHINGLES).alias("open_blocks"),
    )
    rows = compared.join(groups.filter("open_blocks > 0"), "hub")
    members = rows.select("*", _own_block("blocks").alias("i"), _every_block("open_blocks").alias("j"), F.lit(False).alias("open"))
    unlinked = rows.filter("NOT linked").select(
        "*", _every_block("blocks").alias("i"), _own_block("open_blocks").alias("j"), F.lit(True).alias("open")
    )
    cells = members.union(unlinked).select("hub", "i", "j", "member", "size", "differ", "linked", "open")
    return cells.groupBy("hub", "i", "j").applyInArrow(_block_links(percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``docs`` needs the columns ``doc_id`` (integer) and ``text``; others are ignored. Two texts are
    linked if their sets of distinct ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks
    the rows that carry it as their own id.

    Null, empty and blank texts have no shingles and no links. Rows that share a doc_id are one
    document, so the links of each of them count for all. Rows without a doc_id take no part: their
    component_id is null and they are kept. An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    sketches = stored(_sketched(docs, width), "sketches")
    named = sketches.filter("doc_id IS NOT NULL AND set_key IS NOT NULL")
    representatives = stored(
        named.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands"), F.any_value("minima").alias("minima")),
        "representatives",
    )
    pairs = stored(_likely(_stars(representatives), representatives), "pairs")
    wanted = pairs.select(F.col("member").alias("rep")).union(pairs.select("hub")).distinct()
    sets = stored(_sets(docs, wanted.join(representatives.select("rep", "set_key"), "rep"), width), "sets")
    compared = stored(
        pairs.join(sets.withColumnsRenamed({"rep": "member", "shingles": "own"}), "member")
        .join(sets.withColumnsRenamed({"rep": "hub", "shingles": "other"}), "hub")
        .select("member", "hub", "own", "other")
        .mapInArrow(_against_hub(percent), "member long, hub long, size long, differ binary, linked boolean"),
        "compared",
    )
    copies = named.select("doc_id", "set_key").join(representatives.select("set_key", "rep"), "set_key")
    repeated = copies.groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b")).filter("a <> b")
    links = (
        compared.filter("linked").select(F.col("member").alias("a"), F.col("hub").alias("b"))
        .union(_cross_links(compared, percent))
        .union(repeated.select("a", "b"))
    )
    components = connected_components(links).withColumnRenamed("node", "rep")
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(representatives.select("set_key", "rep"), "set_key", "left")
        .join(components, "rep", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents on two-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def unique_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate class, the one with the smallest doc_id.

    Exact repeats of a row's id and text go too. Rows without a doc_id stay.
    """
    kept = near_duplicates(docs, width, percent).filter("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return chosen.select(docs.columns).union(docs.filter("doc_id IS NULL"))
