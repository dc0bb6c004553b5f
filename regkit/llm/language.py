"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one binary classifier over byte n-grams predicts each
bit.  A text gets the language whose codeword loses least against the predictions, each bit
weighted by how well it was learned, so that a few wrong bits are outvoted.
"""

from __future__ import annotations

from itertools import islice, product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regkit.llm.rows import map_texts

UNDETERMINED = "und"
BUCKETS = 4096
MAX_BITS = 31
# Training texts are also cut into pieces of so many characters, as short texts are the hardest.
PIECE_CHARS = (20, 60, 200)

# ASCII characters that are no letters count as spaces.
_LETTERS_ONLY = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


def codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language; columns are distinct two-way splits of the languages.

    Up to MAX_BITS columns, all splits if there are no more; else the random choice among
    several whose closest two rows differ most.
    """
    if n_languages < 2:
        return np.ones((n_languages, 1))
    if n_languages <= 6:
        columns = islice(product((1, -1), repeat=n_languages - 1), 1, None)
        return np.array([(1, *column) for column in columns], float).T[:, :MAX_BITS]
    rng = np.random.default_rng(seed)
    tries = [rng.choice([-1.0, 1.0], (n_languages, MAX_BITS)) for _ in range(50)]
    return max(tries, key=lambda m: MAX_BITS - (m @ m.T - 2 * MAX_BITS * np.eye(n_languages)).max())


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and triples of the lower-cased letters."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b" ", np.uint8).astype(np.uint32)
    pairs = data[:-1] * np.uint32(257) + data[1:]
    triples = (pairs[:-1] * np.uint32(263) + data[2:]) * np.uint32(2654435761) >> np.uint32(21)
    counts = np.bincount(triples, minlength=BUCKETS) + np.bincount(
        (pairs * np.uint32(2246822519) >> np.uint32(21)) + np.uint32(BUCKETS // 2), minlength=BUCKETS
    )
    counts[_BLANKS] = 0
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


# Buckets of runs of blanks, which say nothing about the language.
_BLANKS: list[int] = []
_BLANKS = np.flatnonzero(features("  ")).tolist()


class LanguageModel:
    """Codewords, bit classifiers and bit weights learned from (text, language) pairs."""

    def __init__(self, samples: list[tuple[str, str]], rounds: int = 150, rate: float = 20.0, decay: float = 1e-5):
        self.languages = sorted({language for _, language in samples})
        self.codes = codewords(len(self.languages))
        n_bits = self.codes.shape[1]
        self.weights = np.zeros((BUCKETS + 1, n_bits), np.float32)
        self.trust = np.ones(n_bits)
        if len(self.languages) < 2:
            return
        pieces = [(piece, language) for text, language in samples for piece in _pieces(text)]
        x = np.stack([np.append(features(piece), np.float32(1)) for piece, _ in pieces])
        y = self.codes[[self.languages.index(language) for _, language in pieces]].astype(np.float32)
        speed = np.zeros_like(self.weights)
        for _ in range(rounds):
            slope = y / (1 + np.exp(y * (x @ self.weights)))
            speed = 0.9 * speed + x.T @ slope / len(x) - decay * self.weights
            self.weights += rate * 0.1 * speed
        right = ((x @ self.weights) * y > 0).mean(axis=0)
        self.trust = np.clip(2 * right - 1, 0.01, 1)

    def predict(self, text: str | None, clear_margin: float = 0.1) -> tuple[str, float, bool]:
        """The language, its share of the evidence (0 to 1), and whether a second one comes close."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, True
        bits = features(text) @ self.weights[:-1] + self.weights[-1]
        losses = (np.logaddexp(0, -self.codes * bits) * self.trust).sum(axis=1) / self.trust.sum()
        shares = np.exp(-4 * (losses - losses.min()))
        shares /= shares.sum()
        best = int(shares.argmax())
        second = np.partition(shares, -2)[-2] if len(shares) > 1 else 0.0
        return self.languages[best], float(shares[best]), bool(shares[best] - second < clear_margin)


def has_letter(text: str) -> bool:
    """Numerals such as fractions are no letters."""
    return any(map(str.isalpha, text))


def _pieces(text: str) -> list[str]:
    return [piece for size in PIECE_CHARS if len(text) > size and has_letter(piece := text[len(text) // 3 :][:size])] + [text]


def learn_languages(df: DataFrame, per_language: int = 400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from up to ``per_language`` texts with letters of each language, chosen by a hash of the id.

    Only these texts come to the driver.  Rows without text or language are left out; without
    any sample every text is undetermined.
    """
    usable = df.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    # The hash first thins each language out to a few times the wanted number, so that no task ranks
    # all texts of a frequent one. There is one count per language.
    counts = df.where(F.col(lang_col).isNotNull()).groupBy(lang_col).agg(F.count("*").alias("__texts"))
    low_hash = F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < (4 * per_language / F.col("__texts")) * (1 << 40)
    thinned = usable.select(id_col, lang_col).join(F.broadcast(counts), lang_col).where(low_hash)
    order = Window.partitionBy(lang_col).orderBy(F.pmod(F.xxhash64(id_col), F.lit(1 << 40)), id_col)
    chosen = thinned.select(id_col, lang_col).withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    rows = usable.select(id_col, text_col, lang_col).join(F.broadcast(chosen.select(id_col).distinct()), id_col).orderBy(id_col)
    return LanguageModel([(row[text_col], row[lang_col]) for row in rows.collect()])


def add_languages(df: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every row.

    A null text or one without letters is ``und`` with score 0.
    """
    return map_texts(
        df, lambda: lambda texts: map(model.predict, texts), "lang_pred string, score double, ambiguous boolean", text_col, keep
    )
