"""Find personal data in texts, also behind common disguises, at its exact place.

Plain identifiers are found in the text as it is.  A second pass reads a clearer version of the
text: look-alike letters folded to ASCII, spelled digits written as digits, "[at]" and "dot" as
signs.  The rewriting keeps a map of positions, so what it uncovers is reported as a span of the
original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame

from regkit.llm.rows import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ANY_DIGIT = re.compile(r"[0-9]")
# A match can't begin inside a number: it would have begun at the number's first digit.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, by the Latin letter.
LOOK_ALIKES = {
    "a": "аɑα", "c": "сϲ", "d": "ԁ", "e": "еҽ", "h": "һ", "i": "іι", "j": "ј", "k": "κ", "m": "м", "n": "ո", "o": "оοօ",
    "p": "рρ", "q": "ԛ", "s": "ѕ", "u": "υս", "v": "ν", "w": "ԝ", "x": "хχ", "y": "уγ", "A": "АΑ", "B": "ВΒ", "C": "С", "E": "ЕΕ",
    "H": "НΗ", "I": "ІΙ", "K": "КΚ", "M": "МΜ", "N": "Ν", "O": "ОΟ", "P": "РΡ", "S": "Ѕ", "T": "ТΤ", "X": "ХΧ", "Y": "УΥ", "Z": "Ζ",
}
FOLD = {ord(other): latin for latin, others in LOOK_ALIKES.items() for other in others}
FOLD |= {0xFEE0 + code: chr(code) for code in range(0x21, 0x7F)}  # full-width forms
FOLD |= {ord(dot): "." for dot in "。․‧"} | {ord(dash): "-" for dash in "‐‑‒–−"}

DIGIT_WORDS = {word: str(i) for i, word in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_BRACKETED_AT = r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
_BRACKETED_DOT = r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*"
_DOT = rf"(?:{_BRACKETED_DOT}|\s+dot\s+|\.)"
# "at" and "dot" without brackets are ordinary words unless a known top-level domain ends the address.
# Domains that are common words themselves, such as "in" and "it", don't count.
_TOP_LEVEL = "(?:com|org|net|edu|gov|info|biz|io|dev|app|eu|uk|de|fr|es|nl|se|dk|fi|pl|pt|ch|cz|gr|hu|ie|ru|ua|tr|jp|cn|kr|br|mx|ar|au|nz|ca|za)"
_HOST_END = rf"(?:[a-z0-9-]+{_DOT}){{0,5}}{_TOP_LEVEL}\b"
_HOST = rf"[a-z0-9-]+{_DOT}{_HOST_END}"
_REST_OF_LOCAL = rf"(?:[a-z0-9_+-]+{_DOT}){{0,5}}[a-z0-9_+-]+(?:{_BRACKETED_AT}|\s+at\s+|@){_HOST}"
REWRITES = re.compile(
    rf"""(?P<at>{_BRACKETED_AT}|\s+at\s+(?={_HOST}))
    |(?P<dot>{_BRACKETED_DOT}(?=[a-z0-9])|\s+dot\s+(?=[0-9]|{_DIGIT}\b|{_HOST_END}|{_REST_OF_LOCAL}))
    |(?P<plus>\bplus\s+(?={_DIGIT}\b))
    |\b(?P<digit>{_DIGIT})\b(?:[\s-]+(?={_DIGIT}\b))?""",
    re.IGNORECASE | re.VERBOSE,
)
# A text without any of these holds no disguise.
DISGUISE = re.compile(
    rf"[\[({{<]\s*(?:at|@|dot|\.)\s*[\])}}>]|\sdot\s|\b{_DIGIT}[\s-]+{_DIGIT}[\s-]+{_DIGIT}\b|[{''.join(map(chr, FOLD))}]", re.IGNORECASE
)


def plain_spans(text: str) -> Iterator[Span]:
    """Identifiers that stand openly in the text; those of one kind never overlap."""
    yield from _emails(text)
    if not ANY_DIGIT.search(text):
        return
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            yield match.start(), 1, match.end()
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield match.start(), 2, match.end()
    for match in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            yield match.start(), 3, match.end()


def _emails(text: str) -> Iterator[Span]:
    """From each "@" outwards, so that long runs of letters cost nothing."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        floor = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, 0, domain.end()
            floor = domain.end()
        at = text.find("@", floor)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def reveal(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """The text without disguises, and its edits: their places in it, and their starts and ends in the text."""
    folded = text.translate(FOLD)  # one character for one, so positions stay
    parts, places, starts, ends = [], [0], [0], [0]
    length = done = 0
    for match in REWRITES.finditer(folded):
        new = {"at": "@", "dot": ".", "plus": "+"}.get(match.lastgroup) or DIGIT_WORDS[match["digit"].lower()]
        parts += [folded[done : match.start()], new]
        places.append(length + match.start() - done)
        starts.append(match.start())
        ends.append(match.end())
        length, done = places[-1] + 1, match.end()
    return "".join(parts) + folded[done:], places, starts, ends


def find_spans(text: str) -> list[Span]:
    """All identifiers in a text: the open ones, and disguised ones that no open one of their kind covers."""
    found = list(plain_spans(text))
    if DISGUISE.search(text):
        clear, places, starts, ends = reveal(text)

        def source(position: int) -> tuple[int, int]:
            """Start and end in the text of one character of the clear version."""
            edit = bisect_right(places, position) - 1
            if edit and places[edit] == position:
                return starts[edit], ends[edit]
            start = ends[edit] + position - places[edit] - (1 if edit else 0)
            return start, start + 1

        taken = {kind: [span for span in found if span[1] == kind] for kind in range(len(KINDS))}
        for start, kind, end in plain_spans(clear):
            first, last = source(start)[0], source(end - 1)[1]
            if not any(a <= first and last <= b for a, _, b in taken[kind]):
                found.append((first, kind, last))
    return sorted(found)


def span_text(spans: list[Span]) -> str:
    """Spans as "kind:start:end", joined by commas; the end is exclusive."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets; overlapping ones become one."""
    out, done, cover = [], 0, 0
    for start, kind, end in find_spans(text):
        if start >= cover:
            out += [text[max(done, cover) : start], f"[{KINDS[kind].upper()}]"]
        done = cover = max(cover, end)
    return "".join(out) + text[cover:]


def add_personal_data(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``plain_spans`` and ``spans`` to every row: the openly written identifiers, and all of them.

    Both are strings of "kind:start:end" by start, then kind, in characters of the text.  Null
    and empty texts have none.
    """

    def work(texts):
        for text in texts:
            yield span_text(sorted(plain_spans(text or ""))), span_text(find_spans(text or ""))

    return map_texts(df, lambda: work, "plain_spans string, spans string", text_col, keep)


def redact_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns, with personal data in the text replaced by its kind; a null text stays null."""
    redacted = map_texts(
        df, lambda: lambda texts: ((None if t is None else redact(t),) for t in texts), f"`{text_col}` string", text_col
    )
    return redacted.select(df.columns)
