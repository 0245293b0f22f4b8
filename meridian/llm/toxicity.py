"""Toxicity of texts by a factorization machine over hashed terms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.labelled import labelled_features
from meridian.llm.shared import read_table, small_batches

TERM_BITS = 22
#: A term takes part if it tells the labels apart with at least this log-likelihood ratio, or if it does so
#: together with another term. There are far more pairs than terms, so chance alone reaches higher values.
LEAST_EVIDENCE, LEAST_PAIR_EVIDENCE = 25.0, 40.0
#: Toxic and clean texts in which pairs are counted, at most, and the fewest toxic ones that hold a term of a pair.
PAIR_TEXTS, LEAST_TEXTS, TERMS_AT_ONCE = (2_000, 4_000), 10, 512
FACTORS, STEPS, RATE, RIDGE = 16, 150, 0.1, 1e-4
_WORDS = re.compile(r"\w+")


def terms(text: str) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased words of a text."""
    found = {crc32(word.encode("utf-8", "replace")) for word in set(_WORDS.findall(text.lower()))}
    return np.unique(np.fromiter(found, np.int64, len(found)) & ((1 << TERM_BITS) - 1))


def _entropy_part(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def _surplus(toxic: np.ndarray, clean: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of ``toxic`` against ``clean`` texts where ``odds`` are expected; 0 for too few toxic ones."""
    total = toxic + clean
    ratio = 2 * (_entropy_part(toxic) + _entropy_part(clean) - _entropy_part(total) - toxic * np.log(odds) + total * np.log1p(odds))
    return np.where(toxic > clean * odds, ratio, 0)


def telling_pairs(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """Pairs of terms that share more toxic texts than each term's own record explains, one pair per row.

    The strongest pair comes first. Each further one must pass in the texts that hold none of those before,
    so a toxic text and its copies yield few pairs rather than all of their words.
    """
    draw = np.random.default_rng(5)
    toxic, clean = ([x[i] for i in draw.permutation(len(x))[:most]] for x, most in zip((toxic, clean), PAIR_TEXTS, strict=True))
    found, seen = np.unique(np.concatenate([np.empty(0, np.int64), *toxic]), return_counts=True)
    found = found[seen >= LEAST_TEXTS]
    if len(found) < 2 or not clean:
        return np.empty((0, 2), np.int64)
    held = [np.stack([np.isin(found, x, assume_unique=True) for x in rows]).astype(np.float32) for rows in (toxic, clean)]
    own = (held[0].sum(axis=0, dtype=float) + 1) / (held[1].sum(axis=0, dtype=float) + 1) * (len(clean) / len(toxic)) ** 0.5
    pairs, ratios = [np.empty((0, 2), np.int64)], [np.empty(0)]
    for i in range(0, len(found), TERMS_AT_ONCE):
        both, neither = (x[:, i : i + TERMS_AT_ONCE].T @ x for x in held)
        a, b = np.nonzero(both >= LEAST_TEXTS)
        a, b = a[a + i < b], b[a + i < b]
        ratio = _surplus(both[a, b].astype(float), neither[a, b].astype(float), own[a + i] * own[b])
        strong = ratio >= LEAST_PAIR_EVIDENCE
        pairs.append(np.stack([a + i, b], axis=1)[strong])
        ratios.append(ratio[strong])
    kept, left = [], held[0].astype(bool)
    for a, b in np.concatenate(pairs)[np.argsort(-np.concatenate(ratios), kind="stable")]:
        both = left[:, a] & left[:, b]
        if _surplus(both.sum(dtype=float), held[1][:, a] @ held[1][:, b], own[a] * own[b]) >= LEAST_PAIR_EVIDENCE:
            kept.append((found[a], found[b]))
            left = left[~both]
    return np.array(kept, np.int64).reshape(-1, 2)


class FactorizationMachine:
    """Logistic model with a weight per term and, through factors, one per pair of terms."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        """Fit by full-batch Adam. Without labels of both kinds the score is their mean, or 0 without any."""
        self.terms, self.weights, self.factors = np.empty(0, np.int64), np.zeros(1), np.zeros((1, FACTORS))
        share = labels.mean() if len(labels) else 0.0
        self.bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        if 0 < share < 1:
            rows = [x.astype(np.int64) for x in rows]
            self._choose(rows, labels)
            self._fit(rows, labels)
            wrong = (labels == 1) & (self.scores(rows) < 0.5)
            pairs = telling_pairs([rows[i] for i in np.flatnonzero(wrong)], [rows[i] for i in np.flatnonzero(labels == 0)])
            if len(pairs):
                self.terms = np.union1d(self.terms, pairs)
                self._fit(rows, labels)

    def _choose(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        found, place = np.unique(np.concatenate(rows), return_inverse=True)
        toxic = np.repeat(labels, [len(x) for x in rows])
        seen, hits = np.bincount(place), np.bincount(place, toxic)
        n, t = len(labels), labels.sum()
        cells = ((hits, seen * t / n), (seen - hits, seen * (1 - t / n)), (t - hits, t - seen * t / n), (n - t - seen + hits, (n - seen) * (1 - t / n)))
        ratio = 2 * sum(_entropy_part(a) - a * np.log(np.maximum(b, 1e-12)) for a, b in cells)
        self.terms = found[ratio >= LEAST_EVIDENCE]

    def _pairs(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and places of the known terms in ``rows``."""
        owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
        values = np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64)
        place = np.searchsorted(self.terms, values)
        known = place < len(self.terms)
        known[known] = self.terms[place[known]] == values[known]
        return owner[known], place[known]

    def _logits(self, owner: np.ndarray, place: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        own = self.factors[place]
        sums = np.stack([np.bincount(owner, own[:, f], n) for f in range(FACTORS)], axis=1)
        pairs = (sums**2).sum(axis=1) - np.bincount(owner, (own**2).sum(axis=1), n)
        return self.bias + np.bincount(owner, self.weights[place], n) + pairs / 2, sums

    def _fit(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        owner, place = self._pairs(rows)
        n, m = len(rows), max(len(self.terms), 1)
        self.weights = np.zeros(m)
        self.factors = np.random.default_rng(3).normal(0, 0.05, (m, FACTORS))
        values = [np.array([self.bias]), self.weights, self.factors]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, STEPS + 1):
            logits, sums = self._logits(owner, place, n)
            error = (_sigmoid(logits) - labels) / n
            spread = error[owner, None] * (sums[owner] - self.factors[place])
            slopes = [
                np.array([error.sum()]),
                np.bincount(place, error[owner], m) + RIDGE * self.weights / m,
                np.stack([np.bincount(place, spread[:, f], m) for f in range(FACTORS)], axis=1) + RIDGE * self.factors,
            ]
            for v, g, a, b in zip(values, slopes, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                v -= RATE * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
            self.bias = float(values[0][0])

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        owner, place = self._pairs(rows)
        return _sigmoid(self._logits(owner, place, len(rows))[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score of 0.5 or more) of every text.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``; other columns are
    ignored. A fifth of the ids, by the CRC-32 of their digits, is held out: their labels are never
    learned from. Only the words of a text enter its score, so null and empty texts all get the
    same low one. Repeated rows are scored alike; an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = FactorizationMachine(*labelled_features(docs, labels, "toxic", terms, ~held_out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores([terms(text or "") for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    return toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
