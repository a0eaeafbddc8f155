"""From raw documents to token records, in five stages.

Each stage reads what the one before it wrote and writes its own result as
Parquet; the first four keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kedai.llm import decontamination, near_duplicates, source_mixing, subwords, token_records, toxicity
from kedai.llm.exchange import store
from kedai.session import hand_over_few_texts, new_location


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model learnt from the labelled ones finds toxic."""
    hand_over_few_texts(spark)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents to bring their sources to their weights, in random order."""
    return source_mixing.mix_sources(docs)


def as_token_records(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token records; returns their index."""
    return token_records.write_token_records(docs, new_location(spark, "token_records"), subwords.vocabulary_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("token records", as_token_records),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the document table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
