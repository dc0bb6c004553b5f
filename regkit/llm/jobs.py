"""Corpus jobs over the ``documents`` table; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regkit.llm import bpe, decontaminate, language, licenses, personal_data, quality, secrets, sharding, simhash, url_filter
from regkit.sources.tables import read_table


def read_vocabulary(ranks_file: str | None = None) -> bytes:
    """Content of a rank file; by default ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR."""
    return Path(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both to compare corpora by."""
    documents = read_table(spark, tables_dir, "documents")
    encoded = bpe.encode_texts(documents, read_vocabulary(), keep=["doc_id"], decode=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


# One document in so many is held out of learning, to measure on; it is chosen by a checksum of its id.
HELD_OUT_PART = 5
GOOD_SCORE = 0.3


def is_held_out(id_col: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT_PART == 0, F.lit(False))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by the labels of those not held out; ``predicted`` is 1 from a score of 0.3."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_document_quality(documents, read_table(spark, tables_dir, "labels"))
    return quality.add_quality(documents, model, keep=["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def learn_document_quality(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    return quality.learn_quality(documents, labels.where(~is_held_out()))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learned from the documents not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = language.learn_languages(documents.where(~is_held_out()))
    return language.add_languages(documents, model, keep=["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates by the smallest doc_id."""
    found = simhash.near_duplicate_groups(spark, read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document, with counts and a digest of the openly written ones."""
    found = personal_data.add_personal_data(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    counts = [F.regexp_count("plain_spans", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def assign_shards(spark: SparkSession, tables_dir: str, n_shards: int = 64) -> DataFrame:
    """Place every document on one of ``n_shards`` shards by its id."""
    names = [f"shard-{i:05d}" for i in range(n_shards)]
    return sharding.add_shards(read_table(spark, tables_dir, "documents").select("doc_id"), names)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document, with the places of the phrases that name one."""
    found = licenses.add_licenses(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_places").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document, with counts and a digest of those of a known form."""
    found = secrets.add_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(number: int) -> Column:
        return F.size(F.filter("form_spans", lambda span: span["kind"] == number)).cast("bigint")

    counts = [count(i).alias(f"n_{form.kind}") for i, form in enumerate(secrets.FORMS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_text(F.col("form_spans")), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the ``benchmark`` table, with the item and how much of it."""
    return decontaminate.find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


# What a page filter is told by hand: a national section is wanted, a whole domain is not, and so on.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow the address of every row of ``pages``, by hand-made rules first."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.learn_url_filter(spark), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
