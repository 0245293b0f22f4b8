"""From raw documents to training samples: filter, de-duplicate, pseudonymise, mix and encode.

Each stage takes the documents that the stage before it kept. All stages but the last return rows with
the columns of ``documents``; the last returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.llm.mixing import mixed_documents
from meridian.llm.near_duplicates import unique_documents
from meridian.llm.pseudonyms import pseudonymised, session_key
from meridian.llm.quality import good_documents
from meridian.llm.segmentation import default_model, sampled_segmentations
from meridian.llm.shared import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that text and site together show to be of low quality."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_unique(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return unique_documents(docs)


def hide_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonymised(docs, session_key(spark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources meet their target weights, some of them twice."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two different segmentations of each document into pieces of the vocabulary."""
    return sampled_segmentations(docs, default_model())


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_unique),
    ("personal data", hide_people),
    ("mix", mix),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``. Each stage's rows are written to the shared folder before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
