"""Spelling variants: words one edit apart, found by an index of variable-length grams.

The gram dictionary holds the grams that many words share.  A word is decomposed by taking at every
place the shortest gram that is not in the dictionary, so common beginnings grow until they tell
words apart.  One edit affects only the grams that contain it; so near words share at least one of
each word's rarest grams, one more than an edit can affect, and only the lists of those are merged.
Every pair that meets in a list is then verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from regkit.llm.grams import character_runs
from regkit.session import materialize, new_run_dir

SHORTEST, LONGEST = 3, 5
# The dictionary holds the grams that make up more than this part of all places, so at most as many
# as its inverse; only this bounded dictionary is sent to every task.
FREQUENT_PART = 1 / 100_000
# Letters at either end of a word that are looked up without a gram.
ENDS = 2
# Longer lists are merged by the words' forms with one letter left out instead of pair by pair.
LONG_LIST = 2000
FORM_TIMES = 10

_END = "\0"


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its number of rows ``n``, for words of ``min_length`` code points or more that occur often enough."""
    long = words.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def group_variants(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Per word its ``form`` (the frequent word it is a variant of), ``root``, ``n_near`` and ``form_n``.

    ``counts`` has distinct words and their counts (``word``, ``n``); null words are left out.  Near
    words differ in exactly one inserted, deleted or replaced code point.  The form of a word is its
    most frequent near word (ties: the first in code-point order) if that is at least ten times as
    frequent, else null; ``root`` follows forms to the last.
    """
    run = new_run_dir(spark, "spelling")
    counts = materialize(counts.where("word IS NOT NULL").select("word", F.col("n").cast("bigint")), f"{run}/counts")
    near = near_words(spark, counts, f"{run}/near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= FORM_TIMES * F.col("n")
    found = counts.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = materialize(found, f"{run}/forms")
    roots = _follow(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), f"{run}/roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(forms: DataFrame, path: str) -> DataFrame:
    """Replace every ``root`` by the last word that steps from word to root lead to.

    Each step leads to a word ten times as frequent, so a few rounds that double the steps are enough.
    """
    number = 0
    while True:
        forms = materialize(forms, f"{path}/{number}")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        number += 1


def near_words(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """``word``, ``near``, ``near_n`` for all pairs of words one edit apart, in both directions."""
    dictionary = spark.sparkContext.broadcast(frequent_grams(counts))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = dictionary.value
        for batch in batches:
            keys = [list_keys(word, frequent) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.list_(pa.int64())), *batch.columns], ["keys", "word", "n"])

    lists = counts.mapInArrow(index, "keys array<bigint>, word string, n bigint").select(F.explode("keys").alias("key"), "word", "n")
    lists = materialize(lists, f"{path}/lists")
    long = lists.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > LONG_LIST)
    long = materialize(long.select("key"), f"{path}/long")
    crowded = lists.join(long, "key", "left_semi").select("word", "n").distinct()
    shorter = F.transform(
        F.sequence(F.lit(0), F.length("word")),
        lambda i: F.xxhash64(F.when(i == 0, F.col("word")).otherwise(F.concat(F.substr("word", F.lit(1), i - 1), F.substr("word", i + 1)))),
    )
    merged = lists.join(long, "key", "left_anti").unionByName(crowded.select(F.explode(F.array_distinct(shorter)).alias("key"), "word", "n"))
    a, b = merged.alias("a"), merged.alias("b")
    one_edit = (F.col("a.word") < F.col("b.word")) & (F.abs(F.length("a.word") - F.length("b.word")) <= 1)
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & one_edit & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = met.select(F.col("a.word").alias("u"), F.col("a.n").alias("u_n"), F.col("b.word").alias("v"), F.col("b.n").alias("v_n")).distinct()
    both = F.array(
        F.struct(F.col("u").alias("word"), F.col("v").alias("near"), F.col("v_n").alias("near_n")),
        F.struct(F.col("v").alias("word"), F.col("u").alias("near"), F.col("u_n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def frequent_grams(counts: DataFrame) -> dict[str, int]:
    """The gram dictionary: grams of three and four characters at many places, with their numbers of words."""
    lengths = range(SHORTEST, LONGEST)
    characters = F.regexp_extract_all(F.concat("word", F.lit(_END)), F.lit("(?s)."), F.lit(0))
    grams = F.concat(*[character_runs(F.col("characters"), size) for size in lengths])
    places = counts.select(F.sum(F.length("word") * len(lengths))).first()[0] or 0
    counted = counts.select(characters.alias("characters")).select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return dict(counted.where(F.col("n") > max(1, int(places * FREQUENT_PART))).collect())


def decompose(word: str, frequent: dict[str, int]) -> list[tuple[int, str, int, int]]:
    """The variable-length grams of a word: frequency, text, start and stop of each, in order of place."""
    text = word + _END
    grams = []
    for start in range(len(text) - SHORTEST + 1):
        stop = start + SHORTEST
        while stop - start < LONGEST and stop < len(text) and text[start:stop] in frequent:
            stop += 1
        gram = text[start:stop]
        grams.append((frequent.get(gram, 0), gram, start, stop))
    return grams


def list_keys(word: str, frequent: dict[str, int]) -> list[int]:
    """The lists that a word is put into; any two words one edit apart meet in one of them.

    An edit within the first or last two letters leaves the rest of the word whole.  For any other,
    one of the rarest grams stays whole, one more than the word's bound on affected grams, and with it
    all the text on its other side and the far end of the word: these split the lists of frequent grams.
    """
    grams, size = decompose(word, frequent), len(word)
    holders = Counter(i for _, _, start, stop in grams for i in range(start, stop))
    affected = max(holders[i] for i in range(ENDS, max(ENDS + 1, size - ENDS)))
    keys = {("end", word[: size - ENDS]), ("end", word[: size - ENDS + 1]), ("start", word[ENDS:]), ("start", word[ENDS - 1 :])}
    for _, _, start, stop in sorted(grams)[: affected + 1]:
        if stop <= size - ENDS:
            keys.add(("left", word[:stop], word[-ENDS:]))
        if start >= ENDS:
            keys.add(("right", word[start:], word[:ENDS]))
    return [xxh64_intdigest(_END.join(key).encode("utf-8", "replace")) - (1 << 63) for key in keys]
