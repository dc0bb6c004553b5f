"""Prepare a text corpus for training: keep good texts once, without benchmarks or personal data, as tokens.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` applies them in order
to the ``documents`` table and writes the result of each, so that a lost executor or a stopped
job repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regkit.llm import jobs
from regkit.llm.bpe import encode_texts
from regkit.llm.decontaminate import find_benchmark_items
from regkit.llm.personal_data import redact_texts
from regkit.llm.quality import add_quality
from regkit.llm.simhash import near_duplicate_groups
from regkit.session import drop_run_dir, materialize, new_run_dir
from regkit.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, doesn't reject; a null text counts as empty."""
    model = jobs.learn_document_quality(docs, read_table(spark, tables_dir, "labels"))
    return add_quality(docs, model, out_col="__quality").where(F.col("__quality") >= jobs.GOOD_SCORE).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row, that with the smallest doc_id, of each group of near duplicates.

    Rows are told apart by a number of their own, so repeated and missing ids make no difference; a
    row without an id stays only if its whole group has none.  Null and empty texts form one group.
    """
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    numbered = materialize(numbered, f"{new_run_dir(spark, 'numbered-documents')}/rows")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("__row").alias("row"))
    groups = near_duplicate_groups(spark, numbered.select(order.alias("__order"), "text"), id_col="__order")
    others = groups.where("__order <> component_id").select(F.col("__order.row").alias("__row"))
    return numbered.join(others, "__row", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``, with its own or other values.

    Whether a document goes depends on its text alone, so missing and repeated ids make no
    difference; a null or empty text stays.
    """
    marked = docs.withColumn("__digest", F.sha2("text", 256))
    found = find_benchmark_items(marked, read_table(spark, tables_dir, "benchmark"), id_col="__digest")
    return marked.join(found.select("__digest").distinct(), "__digest", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind, and ``n_chars`` as it is then; a null text stays null."""
    redacted = redact_texts(docs)
    return redacted.withColumns({c: F.length("text").cast("bigint") for c in docs.columns if c == "n_chars"})


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit token ids) and ``n_tokens`` of each document; a null text has none."""
    return encode_texts(docs, jobs.read_vocabulary(), keep=["doc_id"])


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; a stage's table goes as soon as the next one is written."""
    docs, before = read_table(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        out = new_run_dir(spark, "corpus")
        docs = materialize(stage(spark, docs, tables_dir), f"{out}/rows")
        if before:
            drop_run_dir(spark, before)
        before = out
    return docs
