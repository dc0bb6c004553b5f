"""Encrypted chunks: round trip, wrong keys and tampering."""

from __future__ import annotations

from pyspark.sql import functions as F

from regkit.sources.encrypted import decrypt_chunks, encrypt_chunks, sha256_key


def test_round_trip_and_wrong_key(spark):
    # Made-up delivery lines; job 2 is handed a wrong key.
    lines = [(1, n, f"{n:011d};v;2020-01-01;2020-01-01;") for n in (1, 2, 5, 25001, 25002)] + [(2, 1, "æøå;x;;;"), (2, 3, ";;;;")]
    df = spark.createDataFrame(lines, "job_id bigint, line_no bigint, line string")
    keys = df.select("job_id").distinct().select("job_id", sha256_key(F.concat(F.lit("key-"), F.col("job_id").cast("string"))).alias("key"))
    chunks = encrypt_chunks(df, keys, lines_per_chunk=10_000)
    assert {(r.job_id, r.chunk) for r in chunks.collect()} == {(1, 0), (1, 2), (2, 0)}
    given = keys.withColumn("key", F.when(F.col("job_id") == 2, sha256_key(F.lit("wrong-2"))).otherwise(F.col("key")))
    out = decrypt_chunks(chunks, given).collect()
    good = sorted((r.job_id, r.line_no, r.line) for r in out if r.ok)
    assert good == sorted(l for l in lines if l[0] == 1)
    assert [(r.job_id, r.chunk, r.line_no) for r in out if not r.ok] == [(2, 0, None)]


def test_tampered_chunk_fails(spark):
    df = spark.createDataFrame([(1, 1, "a;b;;2020-01-01;")], "job_id bigint, line_no bigint, line string")
    keys = df.select("job_id", sha256_key(F.lit("k")).alias("key"))
    chunks = encrypt_chunks(df, keys).withColumn("ciphertext", F.concat(F.col("ciphertext"), F.lit(b"x")))
    assert [r.ok for r in decrypt_chunks(chunks, keys).collect()] == [False]
