"""Corpus jobs over stored tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents.parquet`` and the tables that a job names.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.decontamination import find_benchmark_passages
from urbanflow.llm.hard_negatives import mine_hard_negatives
from urbanflow.llm.licenses import find_licenses
from urbanflow.llm.ngram_join import linked_documents
from urbanflow.llm.packing import pack_documents
from urbanflow.llm.spot_signatures import fingerprint_edits
from urbanflow.llm.suffix_dedup import removal_report
from urbanflow.llm.token_counts import count_tokens
from urbanflow.llm.token_files import read_token_files, write_token_files
from urbanflow.llm.toxicity import score_toxicity
from urbanflow.llm.url_rules import judge_urls
from urbanflow.llm.vectors import steps
from urbanflow.llm.warc import read_archives, write_archives
from urbanflow.llm.whitening import fit_whitening, identity_error, whiten
from urbanflow.session import fresh_path

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a lower-casing word tokenizer."""
    return count_tokens(load(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    return score_toxicity(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's token ids to packed files and sums up what the files hold."""
    path = fresh_path(spark, "token-files")
    write_token_files(load(spark, data_dir, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training windows of at most 2048 tokens over all documents."""
    return pack_documents(load(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be kept by their url."""
    return judge_urls(load(spark, data_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in documents."""
    return find_licenses(load(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, half-edited copies and neighbours."""
    return fingerprint_edits(load(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_benchmark_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 80 % or more."""
    return linked_documents(load(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return removal_report(load(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its 32 principal axes, one row per embedding and
    axis, with its exact distance to the mean (null if beyond a long) and the
    share of variance that the axis explains."""
    rows = load(spark, data_dir, "embeddings").select("vec_id", steps(F.col("embedding"), 64).alias("vector"))
    rows = rows.where(F.col("vector").isNotNull()).withColumn("vector", F.transform("vector", lambda x: x + 1_000_000))
    model = fit_whitening(rows, components=32)
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if model is None:
        return spark.createDataFrame([], schema)
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])
    away = F.zip_with("vector", sums, lambda x, total: x * model.n - total)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda left, d: F.try_add(left, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (
        whiten(rows.withColumn("deviation", deviation), model)
        .where(F.col("whitened").isNotNull())
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "place").alias("explained"),
            F.lit(identity_error(rows, model)).alias("identity_error"),
        )
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh label is moved
    on by one, as mislabelled rows are what makes mining hard."""
    vec_id, label = F.col("vec_id"), F.col("label")
    rows = load(spark, data_dir, "embeddings").select(
        "vec_id",
        F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        steps(F.col("embedding"), 256).alias("vector"),
        (vec_id % 100 == 0).alias("is_anchor"),
    )
    return mine_hard_negatives(rows).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and returns what reading them back finds.
    The index written beside the archives also lists the bytes given up, if any."""
    path = fresh_path(spark, "web-archives")
    write_archives(load(spark, data_dir, "pages"), f"{path}/archives")
    read_archives(spark, f"{path}/archives", payloads=False).drop("payload").write.parquet(f"{path}/index")

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    return spark.read.parquet(f"{path}/index").where(F.col("problem").isNull()).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
