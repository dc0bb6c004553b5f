"""N-grams as built-in expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def character_runs(characters: Column, size: int) -> Column:
    """All runs of ``size`` neighbours in an array of characters, each as one string, in linear time."""
    later = [F.slice(characters, start + 1, F.greatest(F.size(characters) - size + 1, F.lit(0))) for start in range(size)]
    return reduce(lambda runs, more: F.zip_with(runs, more, lambda a, b: F.concat(a, b)), later)
