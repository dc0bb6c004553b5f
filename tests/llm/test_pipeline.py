"""The corpus pipeline on the smallest tables: what each stage keeps and changes."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from regkit.llm.bpe import read_ranks
from regkit.llm.jobs import read_vocabulary
from regkit.sources.tables import read_table


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = first = read_table(spark, tables, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables).cache()
        assert kept.dtypes == first.dtypes
        assert 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.count() < first.count()
    assert docs.where("text rlike '[a-z]@[a-z]'").count() == 0


def test_run_gives_tokens_of_the_kept_texts(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert len({r.doc_id for r in out}) == len(out) > 0
    tokens = {rank: token for token, rank in read_ranks(read_vocabulary()).items()}
    for row in out[:20]:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.n_tokens and b"".join(tokens[i] for i in ids).decode()


def test_rows_without_or_with_repeated_ids(spark, data_root):
    """Made-up rows: copies under one id, without an id, and a benchmark passage without an id."""
    tables = f"{data_root}/sf0.001"
    item = read_table(spark, tables, "benchmark").where("length(text) > 80").first().text
    words = "the quiet harbour town opened its new library on a cold morning in march and many came".split()
    text, other = " ".join(words), " ".join(reversed(words))
    rows = [(1, text), (1, text), (None, text), (2, text), (3, other), (None, f"{other} more. {item}"), (None, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, tables)
    assert sorted((r.doc_id or 0, r.text == text) for r in kept.collect()) == [(0, False), (1, True), (3, False), (4, False)]
    clean = corpus_pipeline.drop_benchmark_copies(spark, kept, tables).collect()
    assert sorted(r.doc_id for r in clean) == [1, 3, 4]
