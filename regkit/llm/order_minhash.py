"""Order MinHash fingerprints: signatures of a text that follow its edit distance.

A text is cut into units of up to four characters, afresh at every word.  In long stretches
without white space, as in Chinese or encoded text, a unit begins at every character, so that an
insertion changes only the units around it.  Runs of ``k`` units are numbered by occurrence, so
that a repeated run counts each time.  The runs with the smallest hashes are selected and put back
into text order, and each tuple of neighbours becomes one number of the signature.  Plain MinHash
would not see that parts of a text have changed places; this does.

Everything is a column expression.  A run is kept as one integer of hash and place, so that whole
arrays sort as plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The unit is the group; the rest says where the next one begins.
UNITS = r"(?=(\S{1,4}))(?:\S(?=\S{23})|\S{1,4})"
RUN_UNITS = 2
SELECTED = 64
PLACE_BITS = 26  # of 63; the rest is hash

_PLACE_MASK = (1 << PLACE_BITS) - 1
_HASH_MASK = (1 << 63) - 1 - _PLACE_MASK


def add_signature(
    df: DataFrame, text_col: str = "text", out_col: str = "signature", run_units: int = RUN_UNITS, selected: int = SELECTED
) -> DataFrame:
    """Add ``out_col``, an array of integers in text order, to every row; a column of that name is replaced.

    Equal texts have equal signatures.  A null text counts as empty; texts without anything but
    white space have an empty signature, and texts shorter than ``run_units`` units one number.
    """
    units, runs, firsts, ranked, low, least = (f"__{out_col}_{step}" for step in ("units", "runs", "firsts", "ranked", "low", "least"))

    def packed(value: Column, place: Column) -> Column:
        return value.bitwiseAND(F.lit(_HASH_MASK)).bitwiseOR(place.cast("bigint"))

    def run_hash(place: Column) -> Column:
        return packed(F.xxhash64(*[F.get(units, place + i) for i in range(run_units)]), place)

    def is_first(run: Column, at: Column) -> Column:
        """In hash order equal runs stand together, by their place in the text."""
        before = F.coalesce(F.get(runs, at - 1), F.lit(-1))
        return F.shiftright(before, PLACE_BITS) != F.shiftright(run, PLACE_BITS)

    def ranks(first: Column, number: Column) -> Column:
        """The runs from one first to the next, ranked by hash and occurrence."""
        count = F.coalesce(F.get(firsts, number + 1), F.size(runs)) - first
        return F.transform(
            F.slice(runs, first + 1, count),
            lambda run, nth: packed(F.xxhash64(F.shiftright(run, PLACE_BITS), nth), run.bitwiseAND(F.lit(_PLACE_MASK))),
        )

    def neighbours(at: Column) -> Column:
        """A number for the run at a place in text order and the one after it."""
        pair = [F.get(least, at + i).bitwiseAND(F.lit((1 << 63 - PLACE_BITS) - 1)) for i in (0, 1)]
        return F.hash(*pair)

    # Of n evenly spread ranks, about twice those wanted lie below this bound; only they are sorted.
    bound = (F.lit(2.0 * selected * 2**63) / F.greatest(F.size(ranked), F.lit(1))).cast("double")
    smallest = F.slice(F.sort_array(F.when(F.size(low) >= selected, F.col(low)).otherwise(F.col(ranked))), 1, selected)
    by_place = F.transform(
        smallest, lambda r: F.shiftleft(r.bitwiseAND(F.lit(_PLACE_MASK)), 63 - PLACE_BITS).bitwiseOR(F.shiftright(r, PLACE_BITS))
    )
    none = F.array().cast("array<int>")
    places = F.sequence(F.lit(0), F.greatest(F.size(units) - run_units, F.lit(0)))
    numbers = F.sequence(F.lit(0), F.size(runs) - 1)
    return (
        df.withColumn(units, F.regexp_extract_all(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit(UNITS), F.lit(1)))
        .withColumn(runs, F.sort_array(F.transform(places, run_hash)))
        .withColumn(firsts, F.filter(numbers, lambda at: is_first(F.get(runs, at), at)))
        .withColumn(ranked, F.flatten(F.transform(firsts, ranks)))
        .withColumn(low, F.filter(ranked, lambda rank: rank < bound))
        .withColumn(least, F.sort_array(by_place))
        .withColumn(
            out_col,
            F.when(F.size(units) == 0, none).otherwise(
                F.transform(F.sequence(F.lit(0), F.greatest(F.size(least) - 2, F.lit(0))), neighbours)
            ),
        )
        .drop(units, runs, firsts, ranked, low, least)
    )


def likeness(a: Column, b: Column) -> Column:
    """The share (0 to 1) of the longer signature that both have; 1 for equal ones."""
    common = F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)), F.lit(1))
    return F.when(a == b, 1.0).otherwise(common)


def signature_text(signature: Column) -> Column:
    """The signature as hexadecimal text, eight digits a number."""
    return F.array_join(F.transform(signature, lambda n: F.lower(F.right(F.lpad(F.hex(n), 16, "0"), F.lit(8)))), "")
