"""Text quality by compression: which labelled texts does a text resemble?

Two zstandard dictionaries hold typical passages of good and of bad texts.  A text that is like
the good ones gets shorter with the good dictionary.  The normalised difference of the two
compressed sizes, together with how well the text compresses at all, is calibrated to the
probability that a labeller would call the text good.
"""

from __future__ import annotations

import zlib

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regkit.llm.rows import map_texts

# Each piece is compressed by itself, so that the dictionary and not the text's own
# beginning is what the later parts of a long text are compared with.
PIECE_BYTES = 2048
DICTIONARY_BYTES = 65_536
LEVEL = 3


class QualityModel:
    """Dictionaries and calibration learned from (text, is_good) pairs."""

    def __init__(self, samples: list[tuple[str, int]]):
        # One half makes the dictionaries, the other calibrates: known text compresses too well.
        self.dictionaries = [_dictionary([text for text, good in samples[::2] if good == label]) for label in (1, 0)]
        compressors = self.compressors()
        rest = samples[1::2] or samples
        x = np.stack([features(text, compressors) for text, _ in rest]) if rest else np.zeros((1, N_FEATURES))
        y = np.array([good for _, good in rest] or [1], float)
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = _logistic(self._expand(x), y)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in self.dictionaries:
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=known, write_checksum=False, write_content_size=False))
        return out

    def _expand(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -4, 4)
        return np.column_stack([np.ones(len(z)), z, z**2, z[:, :1] * z[:, 1:]])

    def scorer(self):
        """A function from texts to one-value tuples of the probability that the text is good."""
        compressors = self.compressors()

        def score(texts: list[str | None]) -> list[tuple[float]]:
            x = np.stack([features(text or "", compressors) for text in texts])
            return [(p,) for p in (1 / (1 + np.exp(-np.clip(self._expand(x) @ self.weights, -30, 30)))).tolist()]

        return score


N_FEATURES = 3


def features(text: str, compressors: list) -> np.ndarray:
    """Normalised size difference, compressed share of the bytes, and the length's logarithm."""
    data = text.encode("utf-8", "replace")
    good, bad = (
        sum(len(c.compress(data[i : i + PIECE_BYTES])) for i in range(0, len(data), PIECE_BYTES)) for c in compressors
    )
    return np.array([(bad - good) / max(1, bad + good), (bad + good) / max(1, 2 * len(data)), np.log1p(len(data))])


def _dictionary(texts: list[str]) -> bytes:
    """The passages that recur most in whole texts; too few texts for that are a dictionary themselves."""
    data = [text.encode("utf-8", "replace") for text in texts]
    pieces = [text[i : i + PIECE_BYTES] for text in data for i in range(0, len(text), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"\n".join(pieces).ljust(8)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method.

    A step that would not raise the penalised likelihood is halved until it does, so the fit can't
    diverge where the classes are almost separable.
    """
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.diag([0.0] + [1.0] * (x.shape[1] - 1)) + 1e-6 * np.eye(x.shape[1])

    def likelihood(w: np.ndarray) -> float:
        return float(-np.logaddexp(0, (1 - 2 * y) * (x @ w)).sum() - w @ penalty @ w / 2)

    reached = likelihood(weights)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        while (new := likelihood(weights + step)) < reached and np.abs(step).max() >= 1e-6:
            step /= 2
        if new < reached:
            break
        weights, reached = weights + step, new
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_quality(
    df: DataFrame, labels: DataFrame, per_class: int = 1000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Learn from up to ``per_class`` labelled texts of each label (1 good, 0 bad), chosen by a hash of the id.

    Only these texts come to the driver.  Rows without text or label are left out.
    """
    chosen = None
    for label in (1, 0):
        some = labels.where(F.col(label_col) == label).select(id_col, F.col(label_col).alias("good")).distinct()
        some = some.orderBy(F.xxhash64(id_col), id_col).limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    rows = (
        df.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    )
    ordered = sorted(rows.collect(), key=lambda row: (zlib.crc32(str(row[id_col]).encode()), row["text"]))
    return QualityModel([(row["text"], row["good"]) for row in ordered])


def add_quality(
    df: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None, out_col: str = "score"
) -> DataFrame:
    """Add ``out_col``, the probability (0 to 1) that a text is good, to every row; null counts as empty."""
    return map_texts(df, model.scorer, f"{out_col} double", text_col, keep)
