"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory containing
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns. See
each stage's operator for how it handles nulls, duplicates and empty tables.

    spark-submit corpus_pipeline.py DATASET_FOLDER TOKEN_STORE
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerlens.llm import (
    decontamination,
    mixing,
    near_duplicates,
    queries,
    runtime,
    toxicity,
)
from offerlens.session import build_session, work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the dataset's labelled documents."""
    training_tables = queries.table(spark, sf_dir, "documents"), queries.table(
        spark, sf_dir, "labels"
    )
    return toxicity.drop_toxic(docs, toxicity.train(*training_tables))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, targeting the input word count. Documents may repeat."""
    return mixing.mix_sources(docs, queries.rotating_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's position, length and checksum."""
    return queries.write_and_summarize_tokens(docs, work_folder(spark, "tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents`, materializing each result as Parquet."""
    return _apply_stages(STAGES, spark, sf_dir)


def main() -> None:
    """Run the pipeline on a dataset directory and write the token store to the given path."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "dataset", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("store", help="a new folder for the token store")
    args = parser.parse_args()
    docs = _apply_stages(STAGES[:-1], build_session(), args.dataset)
    summary_df = queries.write_and_summarize_tokens(docs, args.store)
    summary_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


def _apply_stages(
    stages: list[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = runtime.store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main()
