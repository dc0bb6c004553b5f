"""Suggestions for identifiers that nobody knows: the known ones they were probably meant to be.

Two texts one typing error apart share a text that is left when at most one character is taken out
of each.  Unknown and known identifiers meet on these shortened texts, so every list they meet in is
as short as the alphabet allows, and only pairs that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpadded(identifier: Column) -> Column:
    """The identifier without spaces at either end, then without leading zeros; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.trim(identifier), "^0+", ""), F.lit(""))


def with_shortened(identifiers: DataFrame, column: str) -> DataFrame:
    """A row for the text of ``column`` itself and for every text with one of its characters taken out.

    ``short`` is a checksum of that text, which is quicker to sort by.  Of neighbouring equal characters
    only the first is taken out, as the others leave the same text.
    """
    text, place = F.col(column), F.col("_place")
    placed = identifiers.withColumn("_place", F.explode(F.sequence(F.lit(0), F.length(text))))
    placed = placed.where((place < 2) | (F.substr(text, place, F.lit(1)) != F.substr(text, place - 1, F.lit(1))))
    left = F.when(place == 0, text).otherwise(F.concat(F.substr(text, F.lit(1), place - 1), F.substr(text, place + 1)))
    return placed.withColumn("short", F.xxhash64(left)).drop("_place")


def is_typo(a: Column, b: Column) -> Column:
    """One character inserted, removed or replaced, or two neighbours swapped."""

    def swapped(i: Column) -> Column:
        return F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b

    swaps = F.when(F.length(a) > 1, F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)).otherwise(F.lit(False))
    return (F.levenshtein(a, b, 1) == 1) | ((a != b) & (F.length(a) == F.length(b)) & swaps)


def suggest_repairs(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``id_type, identifier, suggestion, kind, suggestions`` for every known identifier an unknown one may stand for.

    Both inputs hold distinct ``id_type, identifier``.  ``kind`` is ``padding`` if only spaces at the
    ends or leading zeros differ, else ``typo``.  ``suggestions`` counts the rows of the identifier.
    """
    meant = known.withColumnRenamed("identifier", "suggestion")
    padded = unknown.withColumn("core", unpadded(F.col("identifier"))).join(
        meant.withColumn("core", unpadded(F.col("suggestion"))), ["id_type", "core"]
    )
    a, b = with_shortened(unknown, "identifier"), with_shortened(meant, "suggestion")
    both = a.join(b, ["short", "id_type"]).where(is_typo(F.col("identifier"), F.col("suggestion")))
    pairs = [df.select("id_type", "identifier", "suggestion", F.lit(kind).alias("kind")) for df, kind in ((padded, "padding"), (both, "typo"))]
    # "padding" comes before "typo", so the smaller kind is the one that counts.
    found = pairs[0].unionByName(pairs[1]).groupBy("id_type", "identifier", "suggestion").agg(F.min("kind").alias("kind"))
    counts = found.groupBy("id_type", "identifier").agg(F.count("*").alias("suggestions"))
    return found.join(counts, ["id_type", "identifier"]).select("id_type", "identifier", "suggestion", "kind", "suggestions")
