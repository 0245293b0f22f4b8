"""Labelled texts for training: a bounded sample of labels, joined with features of their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Training reads about this many labelled rows at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000


def labelled_features(
    docs: DataFrame, labels: DataFrame, label: str, features: Callable[[str], np.ndarray], keep: Column | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels (0 or 1) of up to about ``TRAINING_ROWS`` texts.

    ``keep`` restricts the labels by their ``doc_id``. Labels other than 0 and 1, and labels without a
    document, do not count; a null text has the features of an empty one. Only the features reach the
    caller, and the sample of labels is small enough to send to every task.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).filter("label IN (0, 1) AND doc_id IS NOT NULL")
    known = known.filter(keep) if keep is not None else known
    share = min(1.0, TRAINING_ROWS / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(text or "").astype(np.float64) for text in batch.column(0).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["features", "label"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    table = texts.select("text", "label").mapInArrow(run, "features array<double>, label int").toArrow()
    rows = [np.asarray(x.values) for x in table["features"]]
    return rows, table["label"].to_numpy().astype(np.float64)
