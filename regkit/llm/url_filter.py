"""Block or allow web addresses by rules, and where none fits by a classifier over host and path.

The classifier is a logistic regression on hashed character n-grams, learned from a small labelled
table; every step on the addresses is a built-in DataFrame function or one of Spark's own models.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regkit.llm.grams import character_runs
from regkit.llm.labelled_urls import labelled_urls

GRAM_SIZES = (3, 4)
FEATURES = 1 << 14
PENALTY = 0.01

BLOCK, ALLOW = "block", "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://`` or for a null.

    The host ends before the first ``/``, ``?`` or ``#``, the path before the first ``?`` or ``#``.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, group), F.lit("")) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule as text and its verdict; null if none fits.

    ``rules`` are few and kept by hand: (verdict, host, path).  A rule fits its host and all hosts
    below it if the path starts with the rule's.  Of equally long rules the first wins.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    longest_last = sorted(reversed(list(rules)), key=lambda rule: len(rule[1] + rule[2]))
    for action, rule_host, rule_path in longest_last:
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule_host}")) & F.startswith(path, F.lit(rule_path))
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    return text, verdict


def character_grams(host: Column, path: Column) -> Column:
    """All n-grams of host and path, with marks at either end; every digit counts as 0, as numbers tell nothing."""
    text = F.translate(F.concat(F.lit("^"), host, path, F.lit("$")), string.digits, "0" * 10)
    characters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    return F.concat(*[character_runs(characters, size) for size in GRAM_SIZES])


def learn_url_filter(spark: SparkSession, labelled: Iterable[tuple[str, float]] | None = None) -> PipelineModel:
    """Fit the classifier on (address, 1.0 to block or 0.0) pairs; by default on the table of this package."""
    table = spark.createDataFrame(list(labelled_urls() if labelled is None else labelled), "url string, label double")
    counted = HashingTF(inputCol="__grams", outputCol="__features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(
        featuresCol="__features", labelCol="label", predictionCol="__blocked", probabilityCol="__chances", rawPredictionCol="__raw", regParam=PENALTY
    )
    return Pipeline(stages=[counted, model]).fit(table.withColumn("__grams", character_grams(*host_and_path(F.col("url")))))


def judge_urls(df: DataFrame, model: PipelineModel, rules: Iterable[tuple[str, str, str]] = (), url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; columns of these names are replaced.

    ``verdict`` is that of the longest fitting rule, else ``block`` where the classifier finds it
    likelier than not.  An address without a host and path is allowed, as there is nothing against it.
    """
    host, path = host_and_path(F.col(url_col))
    rule, verdict = matching_rule(F.col("__host"), F.col("__path"), rules)
    split = df.withColumns({"__host": host, "__path": path}).withColumn("__grams", character_grams(F.col("__host"), F.col("__path")))
    known = F.concat("__host", "__path") != ""
    learned = F.when(known & (F.col("__blocked") == 1), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    judged = model.transform(split).withColumns({"host": F.col("__host"), "path": F.col("__path"), "rule": rule, "verdict": F.coalesce(verdict, learned)})
    return judged.drop("__host", "__path", "__grams", "__features", "__raw", "__chances", "__blocked")
