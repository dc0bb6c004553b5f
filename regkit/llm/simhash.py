"""SimHash fingerprints of texts and the groups of near duplicates they form.

Two 64-bit fingerprints that differ in at most ``d`` bits agree on at least ``b - d`` of ``b``
blocks (pigeonhole).  So fingerprints meet on every choice of ``b - d`` blocks, and only those
that meet are compared.  Equal fingerprints are one node throughout, and a crowd of similar ones
gives a tree of links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from regkit.llm.components import connected_components
from regkit.llm.rows import map_texts
from regkit.session import materialize, new_run_dir

HASH_SEED = 42
BLOCKS = 6
# Groups of up to this many fingerprints are compared in memory. Larger ones are split again
# by pieces of PIECE_BITS: what then still meets differs in at most 3 pieces, 12 bits.
GROUP_LIMIT = 4096
PIECE_BITS = 4
LINK = -1  # block number of a row that is a link: (LINK, smallest fingerprint reached, fingerprint)

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text: each bit is 1 if it is set in over half the shingle hashes.

    A-Z count as lower case, words end at ASCII white space, and repeated shingles count each
    time.  A text of fewer words than a shingle is one shingle; without words it gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: -shingle_words].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=True)], np.uint64)
    # Bit 8j+k of each hash is added up in byte j of column k; a byte holds up to 255 of them.
    bits = (hashes[:, None] >> _SHIFTS) & _LANES
    sums = np.add.reduceat(bits, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64).T.ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, shingle_words: int = 3, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (bigint) to every row; a null text counts as empty."""
    return map_texts(
        df, lambda: lambda texts: ((fingerprint(t or "", shingle_words),) for t in texts), "fingerprint bigint", text_col, keep
    )


def near_duplicate_groups(
    spark: SparkSession, df: DataFrame, max_bits: int = 3, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's id, its ``fingerprint`` and ``component_id``, the smallest id of its group.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits; a group is all
    that links reach.  Texts without words share the fingerprint 0 and are linked like others.
    Rows without an id belong to groups but never name them.
    """
    run = new_run_dir(spark, "simhash")
    prints = materialize(
        add_fingerprints(df, shingle_words, text_col, [id_col]).withColumnRenamed(id_col, "id"), f"{run}/fingerprints"
    )
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = link_fingerprints(nodes.select("fingerprint"), max_bits, f"{run}/links")
    roots = connected_components(links, f"{run}/components")
    grouped = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Fingerprints that stand alone keep their own first id, so only linked ones meet here.
    group_of = materialize(grouped.join(named, "root").select("fingerprint", "component_id"), f"{run}/groups")
    return prints.join(group_of, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def link_fingerprints(prints: DataFrame, max_bits: int, path: str) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly what pairs within ``max_bits`` bits connect.

    ``prints`` holds distinct values of ``fingerprint``.  ``path`` is a new folder for the links.
    """
    blocks = _pieces(range(64), 64 // BLOCKS + 1, BLOCKS)
    masks = [_mask(kept) for kept in combinations(blocks, BLOCKS - max_bits)]
    meetings = F.explode(
        F.array(*[F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    )
    met = prints.select(meetings.alias("m"), "fingerprint").select("m.block", "m.key", "fingerprint")
    first = materialize(_compare(met, max_bits, masks), f"{path}/first")
    crowded = first.where(F.col("block") != LINK)
    second = materialize(_compare(crowded, max_bits, None), f"{path}/crowded")
    links = first.where(F.col("block") == LINK).unionByName(second)
    return links.select(F.col("key").alias("a"), F.col("fingerprint").alias("b")).distinct()


def _pieces(bits, size: int, count: int | None = None) -> list[list[int]]:
    bits = list(bits)
    count = count or -(-len(bits) // size)
    cuts = [len(bits) * i // count for i in range(count + 1)]
    return [bits[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _mask(pieces) -> int:
    """Bits as a signed 64-bit integer."""
    value = sum(1 << bit for piece in pieces for bit in piece)
    return value - (1 << 64) if value >> 63 else value


def _compare(met: DataFrame, max_bits: int, masks: list[int] | None) -> DataFrame:
    """Link the fingerprints that meet at a (block, key); pass crowded meetings on, split finer.

    ``masks`` gives the bits shared at each block number; without it nothing is passed on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        crowd = None  # (block, key) of the last group that was passed on
        for batch in batches:
            block, key, prints = (
                np.concatenate([old, batch.column(i).to_numpy().astype(np.int64)]) for i, old in enumerate(held)
            )
            new = np.flatnonzero((block[1:] != block[:-1]) | (key[1:] != key[:-1])) + 1
            starts = np.concatenate([[0], new])
            last = int(starts[-1]) if len(block) else 0  # this group may go on in the next batch
            yield from groups(block[:last], key[:last], prints[:last], starts, crowd)
            held = [block[last:], key[last:], prints[last:]]
            here = (int(block[-1]), int(key[-1])) if len(block) else None
            if masks and here and (here == crowd or len(held[0]) > GROUP_LIMIT):
                crowd = here
                yield from split(*held)
                held = [x[:0] for x in held]
        yield from groups(*held, np.zeros(1, np.int64), crowd)

    def groups(block, key, prints, starts, crowd):
        if not len(block):
            return
        starts = starts[starts < len(block)]
        sizes = np.diff(np.append(starts, len(block)))
        if crowd and (int(block[0]), int(key[0])) == crowd:
            yield from split(block[: sizes[0]], key[: sizes[0]], prints[: sizes[0]])
            starts, sizes = starts[1:], sizes[1:]
        values = prints.view(np.uint64)
        two = starts[sizes == 2]
        near = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits]
        roots, members = [prints[near]], [prints[near + 1]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            if masks and size > GROUP_LIMIT:
                yield from split(*(x[start : start + size] for x in (block, key, prints)))
                continue
            for root, reached in _trees(values[start : start + size], max_bits):
                roots.append(np.full(len(reached), root, np.uint64).view(np.int64))
                members.append(reached.view(np.int64))
        root, member = np.concatenate(roots), np.concatenate(members)
        if len(root):
            yield rows(np.full(len(root), LINK), root, member)

    def split(block, key, prints):
        """The rows of a crowded group again, once for each choice of finer pieces to agree on."""
        shared = masks[int(block[0])]
        finer = _pieces([bit for bit in range(64) if not shared >> bit & 1], PIECE_BITS)
        for i, kept in enumerate(combinations(finer, len(finer) - max_bits)):
            yield rows(np.full(len(block), (int(block[0]) + 1) * 10_000 + i), prints & (shared | _mask(kept)), prints)

    def rows(block, key, prints) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(block, pa.int32()), pa.array(key, pa.int64()), pa.array(prints, pa.int64())], ["block", "key", "fingerprint"]
        )

    near = met.repartition("block", "key").sortWithinPartitions("block", "key", "fingerprint")
    return near.mapInArrow(run, "block int, key bigint, fingerprint bigint")


def _trees(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """For each root, the fingerprints that steps of up to ``max_bits`` bits reach from it."""
    while len(values) > 1:
        root, values = values[0], values[1:]
        queue = [root]
        while queue and len(values):
            near = np.bitwise_count(values ^ queue.pop()) <= max_bits
            if near.any():
                reached, values = values[near], values[~near]
                queue.extend(reached)
                yield root, reached
