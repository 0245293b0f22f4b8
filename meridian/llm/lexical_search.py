"""Ranked lexical search of a fixed set of questions over all documents.

Documents are first cut down to the words that the questions use. Many then look alike: they have the
same counts of these words and the same length factor, so every question gives them the same score.
Such documents form a class. Each class is scored once, and its members follow in ascending order of id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.shared import read_table, small_batches, stored

#: Questions are searched in blocks of about this many different words, which every task holds.
BLOCK_TERMS = 50_000
#: A task scores so many classes at once that classes times words stay below this number.
CELLS = 4_000_000
#: UTF-8 bytes of words, with A-Z in lower case; all others become blanks.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


def _question_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch["item_id"], batch["text"].cast(pa.binary()), strict=True):
            counts = Counter(words(text.as_py()))
            yield pa.RecordBatch.from_pydict(
                {"item_id": pa.array([item.as_py()] * len(counts), pa.int64()), "term": pa.array(counts, pa.binary()), "times": pa.array(counts.values(), pa.int64())}
            )


def _bags(vocabulary: dict[bytes, int]):
    """Counts of the vocabulary's words in each document, and the number of all its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = words(text.as_py())
                bag = sorted((vocabulary[w], n) for w, n in Counter(found).items() if w in vocabulary)
                sizes.append(len(found))
                terms.append([t for t, _ in bag])
                times.append([n for _, n in bag])
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "size": pa.array(sizes, pa.int64()), "terms": pa.array(terms, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int64()))}
            )

    return run


def _best(best: list[tuple[int, int]], scores: np.ndarray, members: list[list[int]], k: int) -> list[tuple[int, int]]:
    """The ``k`` best of (minus score, document) after adding the members of the scored classes."""
    least = max(1, -best[-1][0]) if len(best) == k else 1
    use = np.flatnonzero(scores >= least)
    if len(use) > k:
        use = use[scores[use] >= np.partition(scores[use], -k)[-k]]
    # Of equal classes those with the smallest ids count, so k classes hold the k best documents.
    classes = sorted((-int(scores[c]), members[c][0], c) for c in use)[:k]
    return sorted([*best, *[(score, doc) for score, _, c in classes for doc in members[c]]])[:k]


def _scores(questions: list[tuple[int | None, np.ndarray, np.ndarray]], weights: np.ndarray, k: int, cells: int):
    """The ``k`` best documents of this task's classes for each question (id, words, their counts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in questions]
        step = max(1, cells // len(weights))
        for whole in batches:
            for batch in (whole.slice(at, step) for at in range(0, whole.num_rows, step)):
                terms, times = (batch[c].flatten().to_numpy() for c in ("terms", "times"))
                row = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
                length = batch["length"].to_numpy()[row]
                parts = np.zeros((len(weights), batch.num_rows), np.int64)
                parts[terms, row] = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))
                members = batch["members"].to_pylist()
                for q, (_, asked, repeats) in enumerate(questions):
                    best[q] = _best(best[q], repeats @ parts[asked], members, k)
        found = [(item, doc, -score) for (item, *_), docs in zip(questions, best, strict=True) for score, doc in docs]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])

    return run


def _search(docs: DataFrame, rows: list, k: int, cells: int) -> DataFrame:
    """Candidates of each task for the questions whose words are in ``rows``."""
    vocabulary = {term: i for i, term in enumerate(sorted({bytes(r["term"]) for r in rows}))}
    bags = stored(docs.mapInArrow(_bags(vocabulary), "doc_id long, size long, terms array<int>, times array<long>"), "bags")
    n, total = bags.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per word at most
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * holders + 1)))

    length = F.expr(f"100 - 75 + (75 * size * {n}L) div {max(total, 1)}L")
    bag = ["length", "terms", "times"]
    keyed = bags.filter("size(terms) > 0 AND doc_id IS NOT NULL").select("doc_id", length.alias("length"), "terms", "times")
    same = [F.xxhash64(*bag).alias("hash"), *bag]  # equal hashes bring documents together, equal bags make a class
    first = Window.partitionBy("hash", *bag).orderBy("doc_id")
    members = keyed.select("doc_id", *same).withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k)
    classes = members.groupBy("hash", *bag).agg(F.array_sort(F.collect_list("doc_id")).alias("members"))

    asked: dict[int | None, dict[int, int]] = {}
    for r in rows:
        asked.setdefault(r["item_id"], {})[vocabulary[bytes(r["term"])]] = r["times"]
    questions = [(item, np.array(list(own)), np.array(list(own.values()))) for item, own in asked.items()]
    return classes.select(*bag, "members").mapInArrow(_scores(questions, weights, k, cells), "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS, cells: int = CELLS) -> DataFrame:
    """The ``k`` best documents for each question: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored. See :func:`words` for what a word is. With N documents that hold words, a word in df of them
    weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``. If it occurs tf times in a document of length
    factor m, it adds ``weight * (10**9 * tf div (1000 * tf + 8 * m))`` for each time the question holds
    it; m is 25 plus 75 times the document's length over the average. Only scores above 0 count, and
    equal scores are ranked by ascending ``doc_id``.

    Null and empty texts have no words. Repeated rows of ``docs`` are documents of their own; those
    without an id count for the averages but are not returned. Rows of ``items`` with the same id are
    one question, exact repeats counting once. Empty tables give an empty result.
    """
    small_batches(docs.sparkSession)
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    asked = asked.mapInArrow(_question_words, "item_id long, term binary, times long")
    asked = stored(asked.groupBy("item_id", "term").agg(F.sum("times").alias("times")), "questions")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = asked.count() // block_terms + 1
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()  # about block_terms rows
        part = _search(texts, rows, k, cells) if rows else None
        found = part if found is None else found.unionByName(part) if part is not None else found
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
