"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Every vector is rotated and stored as a few one-bit codes, each taken from what the codes before it
leave over, with the code's alignment to the vector and the length of the final rest.  Popcounts of
the codes against the bit planes of an anchor estimate the inner product; by Cauchy-Schwarz the rest
can move it by no more than its length times that of the anchor.  Only rows whose interval may reach
the result are scored, in integers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regkit.session import materialize, new_run_dir

CODES = 4
PLANES = 6  # bits that an anchor's rotated components are rounded to
ROTATION_SEED = 7
# A task holds this many rows at most and streams the anchors past them, in blocks of so many pairs.
ROWS_HELD = 200_000
PAIRS_AT_ONCE = 1_000_000

ENCODED = "id bigint, label bigint, vector array<bigint>, codes binary, alignments array<double>, rest double"


def integer_vectors(df: DataFrame, scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``label`` and ``vector`` with every component as floor(scale * x).

    Rows with a null id, label or vector or with a null or non-finite component are left out.  Of rows
    with the same id the first by label, then vector, counts.  Scores are exact while they fit 53 bits.
    """
    numbers = F.transform(vector_col, lambda x: x.cast("double"))
    sound = ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound)
    whole = F.transform(numbers, lambda x: F.floor(x * scale))
    first = rows.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.min(F.struct(F.col(label_col).cast("bigint").alias("label"), whole.alias("vector"))).alias("r"))
    return first.select("id", "r.label", "r.vector")


def mine_hard_negatives(
    spark: SparkSession, vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label within the band.

    ``vectors`` comes from :func:`integer_vectors`.  Positives are the ``n_positives`` other rows of the
    anchor's label with the highest inner products.  Negatives score from ``least_percent`` of the
    positive's score up to the same score.  Ties go to the smaller id; a shorter vector counts as ended
    by zeros.  An anchor without positives, or a positive without negatives in its band, gives no row.
    """
    run = new_run_dir(spark, "hard-negatives")
    vectors = materialize(vectors, f"{run}/vectors")
    longest, n_rows = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
    dims = max(1, longest or 0)
    rows = materialize(vectors.mapInArrow(_encoder(dims), ENCODED), f"{run}/codes")
    parts = max(-(-n_rows // ROWS_HELD), min(spark.sparkContext.defaultParallelism, 1 + n_rows // 1000))

    anchors = rows.where(is_anchor).select("id", "label", "vector")
    near = _search(rows, anchors.withColumn("bounds", F.array().cast("array<bigint>")), parts, _PositiveSearch(dims, n_positives))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n_positives)
    near = materialize(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), f"{run}/positives")

    bounds = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("bounds"))
    asked = anchors.join(bounds, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "bounds")
    found = _search(rows, asked, parts, _NegativeSearch(dims, n_negatives, least_percent))
    best = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_negatives)
    same = (F.col("f.anchor_id") == F.col("p.anchor_id")) & (F.col("f.bound") == F.col("p.positive_score"))
    return near.alias("p").join(found.alias("f"), same).select(
        "p.anchor_id", "positive_id", "rank", F.col("f.id").alias("negative_id"), "positive_score", F.col("f.score").alias("negative_score")
    )


def _search(rows: DataFrame, anchors: DataFrame, parts: int, search) -> DataFrame:
    """Show every anchor to every part of the rows; a task holds its rows and streams the anchors."""
    none = {name: F.lit(None).cast(kind) for name, kind in (("codes", "binary"), ("alignments", "array<double>"), ("rest", "double"))}
    held = rows.withColumns({"part": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), "is_anchor": F.lit(False), "bounds": F.lit(None).cast("array<bigint>")})
    shown = anchors.withColumns({**none, "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), "is_anchor": F.lit(True)})
    dealt = held.unionByName(shown).repartitionById(parts, F.col("part")).sortWithinPartitions("is_anchor")
    columns = ["is_anchor", "id", "label", "vector", "codes", "alignments", "rest", "bounds"]
    return dealt.select(*columns).mapInArrow(search, "anchor_id bigint, bound bigint, id bigint, score bigint")


def rotation(dims: int) -> np.ndarray:
    """The same random rotation of ``dims`` dimensions everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == dims).all():
        return values.reshape(-1, dims)
    full = np.zeros((len(sizes), dims), values.dtype)
    full[np.arange(dims) < sizes[:, None]] = values
    return full


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows x CODES x words of 64 bits), their alignments and the length of the rest."""
    n, dims = vectors.shape
    left = vectors @ rotation(dims).T
    padded = np.zeros((n, CODES, -(-dims // 64) * 64), bool)
    alignments = np.empty((n, CODES))
    for i in range(CODES):
        bits = left > 0
        padded[:, i, :dims] = bits
        alignments[:, i] = np.abs(left).mean(axis=1)
        left = left - np.where(bits, 1.0, -1.0) * alignments[:, i, None]
    return np.packbits(padded, axis=2, bitorder="little").view(np.uint64), alignments, np.linalg.norm(left, axis=1)


def _encoder(dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, alignments, rest = encode(_matrix(batch.column(2), dims).astype(np.float64))
            packed = pa.array([row.tobytes() for row in codes], pa.binary())
            lists = pa.array(list(alignments), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, packed, lists, pa.array(rest)], ["id", "label", "vector", "codes", "alignments", "rest"])

    return run


class Rows:
    """The rows that a task holds, laid out for comparing them with many anchors at once."""

    def __init__(self, batches: list[pa.RecordBatch], dims: int):
        columns = [pa.concat_arrays([b.column(i) for b in batches]) for i in range(1, 7)]
        self.ids, self.labels = (columns[i].to_numpy(zero_copy_only=False) for i in (0, 1))
        self.vectors = _matrix(columns[2], dims).astype(np.float64)
        words = -(-dims // 64)
        codes = np.frombuffer(b"".join(columns[3].to_pylist()), np.uint64).reshape(-1, CODES, words)
        self.codes = np.ascontiguousarray(codes.transpose(1, 2, 0))
        self.alignments = np.ascontiguousarray(columns[4].flatten().to_numpy(zero_copy_only=False).reshape(-1, CODES).T)
        self.rest = columns[5].to_numpy(zero_copy_only=False)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the inner product of each anchor with each row."""
        n, dims = anchors.shape
        turned = anchors @ rotation(dims).T
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-9)
        levels = np.rint((turned - low) / step).astype(np.int64)
        rounded = low + step * levels
        padded = np.zeros((PLANES, n, self.codes.shape[1] * 64), bool)
        padded[:, :, :dims] = levels >> np.arange(PLANES)[:, None, None] & 1
        planes = np.packbits(padded, axis=2, bitorder="little").view(np.uint64)
        estimate = np.zeros((n, len(self.ids)))
        for code, alignment in zip(self.codes, self.alignments, strict=True):
            # A code is +1 or -1 in each component: twice the sum where it is set, less the whole sum.
            weighted = np.zeros(estimate.shape, np.int32)
            count = np.zeros(len(self.ids), np.int32)
            for w, word in enumerate(code):
                count += np.bitwise_count(word)
                for bit in range(PLANES):
                    weighted += np.bitwise_count(word & planes[bit, :, w, None]).astype(np.int32) << bit
            estimate += alignment * (2 * (step * weighted + low * count) - rounded.sum(axis=1, keepdims=True))
        # The rest of the row meets the whole anchor, the codes meet its rounding error; 1e-6 covers floating point.
        lengths = np.linalg.norm(anchors, axis=1, keepdims=True)
        errors = np.abs(turned - rounded).sum(axis=1, keepdims=True)
        slack = self.rest * lengths + self.alignments.sum(axis=0) * errors
        slack += 1e-6 * (1 + np.abs(estimate) + slack)
        return estimate - slack, estimate + slack


class _Search:
    """Compare streamed anchors with held rows; subclasses choose the rows worth scoring and keep the best."""

    def __init__(self, dims: int, n_best: int):
        self.dims, self.n_best = dims, n_best

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], None
        for batch in batches:
            n_held = batch.num_rows - batch.column(0).true_count
            if n_held:
                held.append(batch.slice(0, n_held))
            asked = batch.slice(n_held)
            if not asked.num_rows or not held:
                continue
            rows = rows or Rows(held, self.dims)
            at_once = max(1, PAIRS_AT_ONCE // len(rows.ids))
            for start in range(0, asked.num_rows, at_once):
                yield self.compare(rows, asked.slice(start, at_once))

    def compare(self, rows: Rows, asked: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels = (asked.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
        anchors = _matrix(asked.column(3), self.dims).astype(np.float64)
        bounds = asked.column(7).to_pylist()
        low, high = rows.intervals(anchors)
        out: list[tuple] = []
        for i, anchor in enumerate(anchors):
            eligible = self.eligible(rows, ids[i], labels[i])
            chosen = np.flatnonzero(eligible & self.promising(np.where(eligible, low[i], -np.inf), high[i], bounds[i]))
            scores = (rows.vectors[chosen] @ anchor).astype(np.int64)  # whole numbers below 2**53: exact
            order = np.lexsort((rows.ids[chosen], -scores))
            for bound, best in self.best(scores[order], bounds[i]):
                picked = order[best]
                out += zip([ids[i]] * len(picked), [bound] * len(picked), rows.ids[chosen[picked]], scores[picked], strict=True)
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "bound", "id", "score"])

    def nth_best(self, low: np.ndarray) -> float:
        """So many rows surely score at least this."""
        return np.partition(low, -self.n_best)[-self.n_best] if len(low) >= self.n_best else -np.inf


class _PositiveSearch(_Search):
    def eligible(self, rows, anchor_id, label):
        return (rows.labels == label) & (rows.ids != anchor_id)

    def promising(self, low, high, bounds):
        return high >= self.nth_best(low)

    def best(self, scores, bounds):
        yield None, np.arange(min(self.n_best, len(scores)))


class _NegativeSearch(_Search):
    def __init__(self, dims: int, n_best: int, least_percent: int):
        super().__init__(dims, n_best)
        self.least_percent = least_percent

    def eligible(self, rows, anchor_id, label):
        return rows.labels != label

    def promising(self, low, high, bounds):
        # What surely lies below the lowest positive fills that positive's list, and so every higher one's.
        surely = self.nth_best(np.where(high <= bounds[-1], low, -np.inf))
        return (low <= bounds[0]) & (high >= max(surely, self.least_percent * bounds[-1] / 100 - 1))

    def best(self, scores, bounds):
        for bound in bounds:
            within = (self.least_percent * bound <= 100 * scores) & (scores <= bound)
            yield bound, np.flatnonzero(within)[: self.n_best]
