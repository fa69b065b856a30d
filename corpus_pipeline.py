"""From raw documents to training sequences.

Toxic documents go, one document of each group of near duplicates stays,
passages of earlier documents are cut out, documents with benchmark passages
go, and the rest is packed. Each stage is written and read again, so a later
one never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflow.llm.decontamination import drop_contaminated
from urbanflow.llm.ngram_join import drop_near_duplicates
from urbanflow.llm.packing import pack_documents
from urbanflow.llm.queries import load, tokenizer
from urbanflow.llm.suffix_dedup import remove_repeats
from urbanflow.llm.toxicity import drop_toxic
from urbanflow.session import fresh_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, load(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
