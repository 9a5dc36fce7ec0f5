"""Build a training sample from raw documents in five sequential stages.

Every stage takes the session, the documents and the data directory, and returns a DataFrame with
the same columns, including any extra ones. Empty input gives empty output. Null text is treated as
empty, and rows with a null id are filtered on their text but excluded from duplicate detection.
Identical rows are kept or dropped together, except that near-deduplication keeps only one of them.
Text is never truncated, regardless of length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lauter.llm.decontamination import drop_contaminated
from lauter.llm.inputs import read_table
from lauter.llm.lines import without_common_lines
from lauter.llm.mixing import sample_mixture
from lauter.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from lauter.llm.queries import BALANCED_MIX
from lauter.llm.toxicity import drop_toxic, fit_toxicity
from lauter.session import build_session
from lauter.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a text classifier trained on the labelled documents in `sf_dir`."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute `n_chars`. No rows are dropped."""
    return without_common_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, near_duplicate_classes(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, downweighting large sources, languages and topics."""
    return sample_mixture(docs, BALANCED_MIX)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the sample."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sample")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
