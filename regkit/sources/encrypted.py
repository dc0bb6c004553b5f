"""Encrypted deliveries: independently encrypted, line-aligned chunks.

A chunk table has ``job_id, chunk, line_nos, ciphertext``: the ciphertext is AES-GCM
over the chunk's lines joined by newlines, and ``line_nos`` numbers them in order.  The
caller supplies one data key per delivery (``job_id, key``); keys are 16, 24 or 32
bytes.  Decryption is a built-in expression, so it runs inside the executors' generated
code; a chunk that fails (wrong or missing key, tampered data, line count mismatch) is
reported, not raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decrypt_chunks(chunks: DataFrame, keys: DataFrame) -> DataFrame:
    """``job_id, chunk, line_no, line, ok``: the lines of chunks that decrypt, one failure row otherwise."""
    joined = chunks.join(keys.select("job_id", "key"), "job_id", "left")
    plain = F.try_aes_decrypt(F.col("ciphertext"), F.col("key"), F.lit("GCM"))
    texts = F.split(F.decode(plain, "UTF-8"), "\n", -1)
    decrypted = joined.select(
        "job_id", F.col("chunk").cast("int").alias("chunk"), "line_nos", texts.alias("texts"), plain.isNotNull().alias("decrypted")
    )
    ok = F.col("decrypted") & (F.size("texts") == F.size("line_nos"))
    lines = F.arrays_zip(F.col("line_nos").alias("line_no"), F.col("texts").alias("line"))
    # explode_outer keeps a failed chunk as one row without a line.
    rows = decrypted.select("job_id", "chunk", F.coalesce(ok, F.lit(False)).alias("ok"), F.explode_outer(F.when(ok, lines)).alias("l"))
    return rows.select("job_id", "chunk", F.col("l.line_no").alias("line_no"), F.col("l.line").alias("line"), "ok")


def encrypt_chunks(lines: DataFrame, keys: DataFrame, lines_per_chunk: int = 10_000) -> DataFrame:
    """Encrypt distinct lines into chunks of line numbers ``[n*k+1, n*(k+1)]`` per delivery.

    The inverse of :func:`decrypt_chunks`, for producing encrypted deliveries.  A chunk
    holds at most ``lines_per_chunk`` lines, so collecting one chunk's lines is bounded.
    """
    numbered = lines.select(
        "job_id", "line_no", "line", F.floor((F.col("line_no") - 1) / lines_per_chunk).cast("int").alias("chunk")
    )
    grouped = numbered.groupBy("job_id", "chunk").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("ls"))
    with_key = grouped.join(keys.select("job_id", "key"), "job_id")
    text = F.array_join(F.transform("ls", lambda x: x["line"]), "\n")
    return with_key.select(
        "job_id",
        "chunk",
        F.transform("ls", lambda x: x["line_no"]).alias("line_nos"),
        F.aes_encrypt(F.encode(text, "UTF-8"), F.col("key"), F.lit("GCM")).alias("ciphertext"),
    )


def sha256_key(text: Column) -> Column:
    """A 32-byte AES key: the SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(F.encode(text, "UTF-8"), 256))
