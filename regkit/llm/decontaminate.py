"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders, everything else
into plain lower-case words.  Documents and questions meet in a hash join on windows of template
words.  Where a question lies in a document, a changed value counts if most places of the old
value have it, as they do when a question is asked again with new values.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from regkit.llm.rows import map_texts

WINDOW_WORDS = 5
MIN_COVER = 0.8
# A window of fewer words that stand for themselves says too little: tables of numbers are all alike.
LITERAL_WORDS = 2
# Windows add up if words put in or left out between them shift their places by up to this part of the item.
MAX_DRIFT = 0.25

# Windows of documents whose hash has no equal among the questions' at this many slots stay
# out of the join. The size is fixed, however many questions there are.
SLOTS = 1 << 22

# Scripts written without spaces between words: each character counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003134f]")
EDGE = re.compile(r"^[\W_]+|[\W_]+$")
NUMBER = re.compile(r"[$€£+-]?\d[\d.,:/-]*(?:%|[a-z]{1,3})?", re.IGNORECASE)
SENTENCE_END = re.compile(r"[.!?:;][\W_]*$")
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons ounce ounces pound pounds ml l liter liters "
    "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents "
    "dollar dollars euro euros percent degree degrees".split()
)

# A word's code is its hash with these flags in the lowest bits; 0 is no word at all.
TITLE, ENDS, IS_NUMBER, IS_UNIT = 1, 2, 4, 8
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = 1, 2, 3  # template words of the placeholders
REMEMBERED_WORDS = 300_000


class _Codes(dict):
    """Codes of words as they stand between white space; a full one starts afresh."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        only_letters = word.isalpha()
        core = word if only_letters else EDGE.sub("", word)
        code = 0
        if core:
            plain = core.lower()
            code = xxh64_intdigest(plain.encode("utf-8", "replace")) >> 5 << 4 | 1 << 62
            code |= TITLE * (core[0].isupper() and core[1:].islower()) | IS_UNIT * (plain in UNITS)
            if not only_letters:
                code |= ENDS * bool(SENTENCE_END.search(word)) | IS_NUMBER * bool(NUMBER.fullmatch(core))
        self[word] = code
        return code


@lru_cache(maxsize=1)
def _shared_codes() -> _Codes:
    """One table of codes per Python worker: later tasks go on with what earlier ones have met."""
    return _Codes()


def read_template(text: str, codes: dict[str, int]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Template words as numbers, where placeholders stand, and the words behind them."""
    words = (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()
    found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    places = np.flatnonzero(found)
    found = found[places]
    before = np.concatenate([[ENDS], found[:-1]])
    number = found & IS_NUMBER > 0
    unit = (found & IS_UNIT > 0) & (before & IS_NUMBER > 0)
    name = (found & TITLE > 0) & (before & ENDS == 0) & ~number & ~unit
    template = np.select([number, unit, name], [NUMBER_SLOT, UNIT_SLOT, NAME_SLOT], found >> 4)
    return template, number | unit | name, [words[i] for i in places] if (number | unit | name).any() else words


def hash_windows(template: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` template words in a row."""
    count = max(0, len(template) - size + 1)
    words, hashes = template.astype(np.uint64), np.full(count, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ words[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def _windows(df: DataFrame, id_col: str, text_col: str, wanted: bytes | None = None) -> DataFrame:
    """One row per template window with enough literal words: ``id``, ``n_words`` in such windows, ``at``, ``hash``, and the places (``slots``) and ``values`` of its placeholders.

    ``wanted`` holds a bit per slot; windows of other slots are left out.
    """

    def make_worker():
        codes = _shared_codes()
        bits = None if wanted is None else np.unpackbits(np.frombuffer(wanted, np.uint8)).view(bool)

        def work(texts):
            for text in texts:
                template, is_slot, words = read_template(text or "", codes)
                hashes = hash_windows(template, WINDOW_WORDS)
                slots_before = np.concatenate([[0], np.cumsum(is_slot)])
                literal = slots_before[WINDOW_WORDS:] - slots_before[: len(hashes)] <= WINDOW_WORDS - LITERAL_WORDS
                starts = np.flatnonzero(literal if bits is None else literal & bits[hashes & (SLOTS - 1)])
                windows = []
                for at, value in zip(starts.tolist(), hashes[starts].tolist(), strict=True):
                    inside = np.flatnonzero(is_slot[at : at + WINDOW_WORDS]) + at
                    values = [EDGE.sub("", words[i]).lower() for i in inside.tolist()]
                    windows.append({"at": at, "hash": value, "slots": inside.tolist(), "values": values})
                # Words outside all such windows can't be found and don't count.
                yield int(np.convolve(literal, np.ones(WINDOW_WORDS)).astype(bool).sum()) if len(hashes) else 0, windows

        return work

    schema = "n_words int, windows array<struct<at:int,hash:bigint,slots:array<int>,values:array<string>>>"
    read = map_texts(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), make_worker, schema, keep=["id"])
    return read.select("id", "n_words", F.explode("windows").alias("w")).select("id", "n_words", "w.*")


def find_benchmark_items(
    documents: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", min_cover: float = MIN_COVER
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``id_col``, ``item_col``, ``covered``, ``new_values``.

    ``covered`` is the share of the item's words, at least ``min_cover``, that lie in common
    windows in one part of the document, without placeholders whose new value is not that of most
    places of the old one.  ``new_values`` tells whether any placeholder has another value than in the
    item.  Null and empty texts hold nothing.  Items of fewer than WINDOW_WORDS words, or of hardly
    any words but numbers and names, are too short to tell a copy from chance and are never found.
    """
    asked = _windows(items.dropDuplicates([item_col, text_col]), item_col, text_col).select(
        F.col("id").alias("item"), F.col("n_words").alias("item_words"), F.col("at").alias("item_at"), "hash", "slots", F.col("values").alias("old")
    )
    # At most SLOTS numbers come to the driver, however many items there are.
    slots = asked.select(F.col("hash").bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    wanted = np.zeros(SLOTS, bool)
    wanted[slots.to_numpy(np.int64)] = True
    met = _windows(documents, id_col, text_col, np.packbits(wanted).tobytes()).drop("slots").join(asked, "hash")

    # One place of an item in a document has one distance between the two counts of words.
    pairs = F.arrays_zip("slots", "old", F.col("values").alias("new"))
    places = met.groupBy("id", "item", "item_words", (F.col("at") - F.col("item_at")).alias("distance")).agg(
        F.collect_set("item_at").alias("starts"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")
    )

    def is_stray(pair: Column) -> Column:
        same = F.filter("pairs", lambda other: other["old"] == pair["old"])
        return (pair["old"] != pair["new"]) & (2 * F.size(F.filter(same, lambda other: other["new"] == pair["new"])) <= F.size(same))

    words = F.array_distinct(F.flatten(F.transform("starts", lambda start: F.sequence(start, start + WINDOW_WORDS - 1))))
    stray = F.transform(F.filter("pairs", is_stray), lambda pair: pair["slots"])
    changed = F.exists("pairs", lambda pair: pair["old"] != pair["new"])
    # Distances within the allowed drift share at least one of two overlapping ranges.
    near = F.floor(F.col("distance") / F.greatest(F.lit(2), F.ceil(F.col("item_words") * MAX_DRIFT)))
    counted = places.select("id", "item", "item_words", changed.alias("changed"), F.array_except(words, stray).alias("words"), F.explode(F.array(near, near + 1)).alias("near"))
    covered = counted.select("id", "item", "item_words", "near", "changed", F.explode("words").alias("word"))
    found = covered.groupBy("id", "item", "item_words", "near").agg(F.count_distinct("word").alias("common"), F.bool_or("changed").alias("changed"))
    share = F.col("common") / F.col("item_words")
    best = found.where(share >= min_cover).groupBy("id", "item").agg(F.max(F.struct(share.alias("covered"), (~F.col("changed")).alias("same"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.covered", (~F.col("best.same")).alias("new_values"))
