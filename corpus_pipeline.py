"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that its predecessor kept, decides about all of them, and hands on the
rest. ``run`` writes what each stage returns to the shared work folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import decontamination, line_quality, near_duplicates, personal_data, source_mixing
from loanlake.llm.common import one_per_id, read, stage

# Training gains nothing from a text whose wording is mostly another's, so copies count as such from this percentage on.
NEAR_DUPLICATE_PERCENT = 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that no rejected row names; documents without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line-chain classifier accepts."""
    model = line_quality.train(docs, read(spark, sf_dir, "labels"))
    return line_quality.accepted(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, and one row of each repeated id."""
    docs = one_per_id(docs)
    return _without(docs, near_duplicates.near_duplicates(docs, NEAR_DUPLICATE_PERCENT).where("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    return _without(docs, decontamination.contamination(docs, read(spark, sf_dir, "benchmark")).where("contaminated"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by tags."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that the weighted mixture of sources takes, with how many words of which document they are."""
    return source_mixing.mixed_texts(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("source mixing", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
