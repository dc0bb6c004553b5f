"""Scan texts for credentials: known forms, and strings too random to be words.

Everything is a column expression.  Patterns find assignments to secret names, access keys and
long hexadecimal strings.  Other long strings count if some window in them has high Shannon
entropy for its character class; the entropy follows the window by the counts of the one
character that enters and the one that leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,kind:int,end:int,value:string>>"


@dataclass(frozen=True)
class Form:
    """A known form of secret: the part in ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


FORMS = (
    Form(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_chars=6,
    ),
    Form("access", r"AKIA[A-Z0-9]{16,}"),
    Form("hex", r"[0-9a-f]{24,}"),
)
ENTROPY = "entropy"

WINDOW = 20
# Whole strings of at least a window's length that hold a digit.
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Character classes with the least entropy, in bits a character, that a window must reach.
CLASSES = ((r"^[0-9-]+$", 3.2), (r"^[0-9A-Fa-f-]+$", 3.2), (r"^.+$", 3.85))
# Parts that are known to be harmless; what stands around them is tested without them.
_PLACEHOLDER = (
    r"(?<![A-Za-z0-9])[A-Za-z0-9]*?"
    r"(?i:example|sample|dummy|placeholder|changeme|xxxx|0123456789|12345678|abcdef|qwerty)[A-Za-z0-9]*+"
)
# Words, in camel case too, and numbers: unlike the text between two slashes of a random string.
_WORD = r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)++[0-9]{0,4}+|[0-9]++|[A-Za-z])(?![A-Za-z0-9])"
_NAME = rf"(?:{_WORD}[_=+-]*+)++"
ALLOWED = rf"{_PLACEHOLDER}|(?<=/){_NAME}(?![^/])|^{_NAME}(?=/)"
# Long strings are tested in pieces that overlap by all but one character of a window.
PIECE = rf"(?=(.{{1,{5 * WINDOW}}})).{{1,{4 * WINDOW + 1}}}"


def find_matches(text: Column, pattern: str, kind: int, group: int = 0, min_chars: int = 0) -> Column:
    """Non-overlapping matches as (start, kind, end, value), in characters; the end is exclusive.

    Their places follow from the lengths of the matches and of the text between them.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["hit"].isNull(), acc).otherwise(
            F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).cast(SPAN_TYPE).alias("spans"))
        )

    none = F.array().cast(SPAN_TYPE)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    long_enough = F.filter(found, lambda span: F.length(span["value"]) >= min_chars)
    return F.when(text.rlike(pattern), long_enough).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters in a row."""

    def part(count: Column) -> Column:  # n log n, which is 0 for no and for one character
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def step(acc: Column, at: Column) -> Column:
        inside = F.substr(value, F.greatest(at - window, F.lit(1)), F.least(at - 1, F.lit(window)))
        enters, leaves = F.substr(value, at, F.lit(1)), F.substr(value, at - window, F.lit(1))
        kept = F.when(at > window, F.substr(inside, F.lit(2))).otherwise(inside)
        out = F.when(at > window, F.length(inside) - F.length(F.replace(inside, leaves, F.lit("")))).otherwise(0)
        into = F.length(kept) - F.length(F.replace(kept, enters, F.lit("")))
        total = acc["total"] - part(out) + part(out - 1) - part(into) + part(into + 1)
        entropy = F.when(at >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(acc["best"], entropy).alias("best"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step, lambda acc: acc["best"])


def add_secrets(df: DataFrame, text_col: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add ``form_spans`` and ``spans``: secrets of a known form, and those with the random strings.

    Both are arrays of (start, kind, end, value) by start, then kind; kinds count through FORMS,
    the random strings come last.  A random string that overlaps a secret of known form is left
    out, and so is one that is random only in parts that match ``allowed``.  A null text counts as empty.  Columns of these names are
    replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    forms = F.concat(*[find_matches(text, f.pattern, i, f.group, f.min_chars) for i, f in enumerate(FORMS)])

    def is_random(part: Column) -> Column:
        least = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            least = F.when(part.rlike(pattern), bits).otherwise(least)
        pieces = F.regexp_extract_all(part, F.lit(PIECE), F.lit(1))
        return (F.length(part) >= WINDOW) & F.exists(pieces, lambda piece: window_entropy(piece) >= least)

    def holds_random(span: Column) -> Column:
        return F.exists(F.split(span["value"], allowed, -1), is_random)

    def is_new(span: Column) -> Column:
        return ~F.exists("form_spans", lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"]))

    candidates = find_matches(text, CANDIDATE, len(FORMS))
    found = df.withColumn("form_spans", F.array_sort(forms))
    random = F.filter(F.filter(candidates, is_new), holds_random)
    return found.withColumn("spans", F.array_sort(F.concat("form_spans", random)))


def span_text(spans: Column) -> Column:
    """Spans as "kind:start:end", joined by commas."""
    names = F.array(*[F.lit(kind) for kind in (*(form.kind for form in FORMS), ENTROPY)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
