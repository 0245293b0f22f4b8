"""Quality of documents: what the text shows, combined with what its site usually delivers."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.labelled import labelled_features
from meridian.llm.shared import read_table, small_batches, stored

_KINDS = (
    string.ascii_uppercase.encode(), string.digits.encode(), b".,;:?'\"-()", b"!|", b"#$%&*+/<=>@[\\]^_`{}~", b"\n", b" \t",
)
RIDGE, STEPS = 1e-3, 30
#: Pseudo-counts of a prior when sites differ so much that the data ask for less, or hardly at all.
LEAST_PRIOR, MOST_PRIOR = 2.0, 10_000.0


def text_features(text: str) -> np.ndarray:
    """Shares of character kinds, word length, and how much of the text repeats itself."""
    data = text.encode("utf-8", "replace")
    size, words, lines = max(len(data), 1), data.split(), data.splitlines()
    shares = [(len(data) - len(data.translate(None, kind))) / size for kind in _KINDS]
    return np.array(
        [
            *(np.log1p(100 * x) for x in shares),
            np.log1p(size),
            np.log1p(size / max(len(words), 1)),
            len(set(words)) / max(len(words), 1),
            len(set(lines)) / max(len(lines), 1),
        ]
    )


class LogisticModel:
    """Ridge logistic regression on standardised features, fitted by Newton steps."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        """Without labels of both kinds every text gets their mean, or 0.5 without any label."""
        width = len(text_features(""))
        x = np.array(rows).reshape(-1, width)
        self.mean, self.scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(width), np.ones(width))
        share = labels.mean() if len(labels) else 0.5
        self.weights = np.zeros(width * 2 + 1)
        self.weights[0] = np.log((share + 1e-6) / (1 - share + 1e-6))
        if not len(labels) or not 0 < share < 1:
            return
        x = self._inputs(x)
        for _ in range(STEPS):
            p = self._logistic(x @ self.weights)
            slope = x.T @ (labels - p) / len(x) - RIDGE * self.weights
            curve = (x.T * (p * (1 - p))) @ x / len(x) + RIDGE * np.eye(x.shape[1])
            self.weights += np.linalg.solve(curve, slope)

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.hstack([np.ones((len(z), 1)), z, z * z])

    @staticmethod
    def _logistic(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -12, 12)))

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return self._logistic(self._inputs(np.array(rows).reshape(-1, len(self.mean))) @ self.weights)


def _with_evidence(docs: DataFrame, model: LogisticModel) -> DataFrame:
    """Each row of ``docs`` as the struct ``document``, and ``evidence``: the chance of good quality by text alone."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field("text").to_pylist()
            scores = model.scores([text_features(text or "") for text in texts])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["document", "evidence"])

    return rows.mapInArrow(run, rows.withColumn("evidence", F.lit(0.5)).schema)


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _prior_size(groups: DataFrame, mean: Column) -> float:
    """How many documents the prior of a level weighs, from how much its groups differ beyond chance.

    ``groups`` has ``n``, ``good`` (the sum of evidence) and ``squares``; ``mean`` is each one's prior.
    """
    row = groups.select("n", "good", "squares", mean.alias("mean")).agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("n")).alias("n2"), F.sum("good").alias("good"),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("mean"), 2)).alias("between"),
        F.sum(F.col("squares") - F.col("good") * F.col("good") / F.col("n")).alias("within"),
    ).first()
    if not row["n"] or row["n"] <= row["groups"] or row["n"] * row["n"] <= row["n2"]:
        return MOST_PRIOR
    chance = row["within"] / (row["n"] - row["groups"])
    spread = (row["between"] - (row["groups"] - 1) * chance) / (row["n"] - row["n2"] / row["n"])
    share = row["good"] / row["n"]
    return float(min(max(share * (1 - share) / spread - 1, LEAST_PRIOR), MOST_PRIOR)) if spread > 0 else MOST_PRIOR


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """``host``, ``path``, their posterior shares of good documents, and the ``shift`` in log-odds they imply.

    A host's share is drawn towards the share of all documents, a path's towards its host's, and the
    more so the fewer documents it has.
    """
    paths = evidence.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("evidence").alias("good"), F.sum(F.col("evidence") * F.col("evidence")).alias("squares")
    )
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    share = F.lit(0.5 if total is None else total)
    prior = _prior_size(hosts, share)
    hosts = hosts.select(F.col("host").alias("h"), ((F.col("good") + prior * share) / (F.col("n") + prior)).alias("host_share"))
    joined = paths.join(hosts, F.col("host").eqNullSafe(F.col("h")))
    prior = _prior_size(joined, F.col("host_share"))
    path_share = (F.col("good") + prior * F.col("host_share")) / (F.col("n") + prior)
    return joined.select("host", "path", "host_share", path_share.alias("path_share")).withColumn(
        "shift", _log_odds(F.col("path_share")) - _log_odds(share)
    )


def judged_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``document`` (a row of ``docs``), its ``evidence``, ``host_share``, ``path_share``, ``quality`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and the columns named by ``host`` and ``path``, which group
    documents into sites and their sections. ``labels`` needs ``doc_id`` and ``quality``. ``quality`` is the
    chance that a document is good by its text and its site together; documents at 0.5 or more are
    kept. A null text is judged as an empty one, a null host or path is a group of its own, repeated
    rows are judged each, and an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    scored = _with_evidence(docs, LogisticModel(*labelled_features(docs, labels, "quality", text_features)))
    sites = (F.col(f"document.{host}").alias("host"), F.col(f"document.{path}").alias("path"))
    posteriors = site_posteriors(stored(scored.select(*sites, "evidence"), "evidence"))
    posteriors = stored(posteriors, "posteriors").alias("p")  # a table of known size: texts are not shuffled to meet a small one
    same = scored[f"document.{host}"].eqNullSafe(F.col("p.host")) & scored[f"document.{path}"].eqNullSafe(F.col("p.path"))
    quality = 1 / (1 + F.exp(-(_log_odds(F.col("evidence")) + F.col("shift"))))
    return scored.join(posteriors, same).select("document", "evidence", "host_share", "path_share", quality.alias("quality")).withColumn(
        "kept", F.col("quality") >= 0.5
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns."""
    return judged_quality(docs, labels).filter("kept").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document and whether it is kept."""
    judged = judged_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("document.doc_id", "evidence", "host_share", "path_share", "quality", "kept")
