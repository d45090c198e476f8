"""Build an ordered training mixture from raw documents.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage takes
the Spark session, the previous stage's output, and that directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.decontamination import decontaminate
from leadmill.llm.minhash import MinHash
from leadmill.llm.mixing import mix_sources, compute_temperature_mixture
from leadmill.llm.near_duplicates import drop_near_duplicates
from leadmill.llm.pii import mask_personal_data
from leadmill.llm.queries import read_training_labels
from leadmill.llm.toxicity import fit_toxicity
from leadmill.session import build_session, materialise
from leadmill.sources.tables import read_table


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Documents with null or empty text are kept."""
    return fit_toxicity(docs, read_training_labels(spark, sf_dir)).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity threshold 0.8), keeping the lowest ID in each group.

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them. Other texts are unchanged."""
    return _update_char_count(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return _update_char_count(mask_personal_data(docs))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``position`` in the training order, upsampling small sources to their target weight."""
    return mix_sources(docs, compute_temperature_mixture(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_personal),
    ("mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory for the next stage.

    An empty input table passes through every stage and produces an empty mixture.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into an ordered training mixture."
    )
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new Parquet folder for the mixture")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
