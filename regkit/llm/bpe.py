"""Byte-level BPE encoding and decoding with a lazily built finite-state transducer.

A piece of text has exactly one BPE encoding, and a token sequence is that encoding exactly
if each neighbouring pair of tokens is: no merge reaches across the border between the two
before both are complete.  That local condition makes encoding a finite-state job.  The
transducer reads bytes and keeps, for each place where the current token may have begun, the
token before it and the bytes since; a token leaves as soon as all open readings agree on it,
which is at most one longest token later.  States are built when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame

from regkit.llm.rows import map_texts

# The split pattern published with the vocabulary: merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ID_BYTES = 4
LOOKAHEAD = 256  # bytes after which certain tokens leave a piece that is still being read
NEVER = 1 << 62


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes to rank from the content of a rank file: one base64 token and its rank per line."""
    lines = (line.split() for line in vocabulary.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Transducer:
    """Maps the bytes of one piece to its token ids, packed as little-endian 32-bit integers.

    A state is the tuple of open readings: (last complete token, bytes of the open token) each;
    the last reading has no open bytes, so its token ends the encoding of the bytes so far.
    ``max_states`` bounds the memory of the built part of the machine; beyond it, it starts afresh.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 300_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.emitted = {rank: (len(token), rank.to_bytes(ID_BYTES, "little")) for token, rank in ranks.items()}
        self.prefixes = {token[:i] for token in ranks for i in range(1, len(token))}
        self.spines: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self.max_states = max_states
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[tuple, int] = {((-1, b""),): 1}
        self.readings: list[tuple] = [(), ((-1, b""),)]
        self.closed: list[tuple[int, bytes]] = [(0, b""), (0, b"")]  # size and id of each state's last token
        self.steps: dict[int, int] = {}  # 256 * state + byte: next state
        self.fits: dict[int, bool] = {}

    def encode(self, piece: bytes) -> bytes:
        """Packed ids of one piece of the split text."""
        if len(self.readings) > self.max_states:
            self._restart()
        found, path, state, next_state = [], [], 1, self.steps.get
        for at in range(0, len(piece), LOOKAHEAD):
            if at:
                found.append(self._emit(path, certain=True))
            for byte in piece[at : at + LOOKAHEAD]:
                state = next_state(state << 8 | byte) or self._move(state, byte)
                path.append(state)
        found.append(self._emit(path))
        return b"".join(found)

    def _emit(self, path: list[int], certain: bool = False) -> bytes:
        """Take the ids of the bytes whose states are in ``path`` from it, or only those that are certain.

        Where just one reading was open, the tokens up to there hold whatever follows.
        """
        end = len(path)
        while certain and end and len(self.readings[path[end - 1]]) > 1:
            end -= 1
        states, ids = path[:end], []
        del path[:end]
        while end:
            size, packed = self.closed[states[end - 1]]
            ids.append(packed)
            end -= size
        return b"".join(reversed(ids))

    def _move(self, state: int, byte: int) -> int:
        """Build the step of ``state`` on ``byte``."""
        readings, closed, added = [], -1, bytes((byte,))
        for last, part in self.readings[state]:
            grown = part + added
            if closed < 0:
                token = self.ranks.get(grown, -1)
                if token >= 0 and (last < 0 or self.fit(last, token)):
                    closed = token
            if grown in self.prefixes:
                readings.append((last, grown))
        if closed < 0:
            raise ValueError("the vocabulary has no token for a byte of the text")
        readings.append((closed, b""))
        found = tuple(readings)
        target = self.numbers.get(found)
        if target is None:
            target = self.numbers[found] = len(self.readings)
            self.readings.append(found)
            self.closed.append(self.emitted[closed])
        self.steps[state << 8 | byte] = target
        return target

    def fit(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they stand side by side."""
        known = self.fits.get(left << 32 | right)
        if known is None:
            known = self.fits[left << 32 | right] = self._fit(left, right)
        return known

    def _fit(self, left: int, right: int) -> bool:
        # Merges run by rank. Walk through the times at which the pieces at the border change:
        # a merge across the border happens if its rank comes before the next change of either.
        lefts, rights = self._spine(left, -1), self._spine(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            across = self.ranks.get(a + b, NEVER)
            # At equal rank the leftmost merge goes first: the one inside the left token.
            if across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            if b_ends <= a_ends:
                j += 1

    def _spine(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Pieces at one edge of a token as it is built, each with the rank that absorbs it."""
        known = self.spines[side].get(token)
        if known is None:
            piece, known = self.tokens[token], [(self.tokens[token], NEVER)]
            while len(piece) > 1:
                rank = self.ranks[piece]
                piece = self._halves(piece, rank)[side]
                known.append((piece, rank))
            known.reverse()
            self.spines[side][token] = known
        return known

    def _halves(self, token: bytes, rank: int) -> list[bytes]:
        """The two pieces whose merge makes ``token``: apply all earlier merges to its bytes."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(pairwise(parts)))
            if best >= rank:
                raise ValueError(f"token {rank} can't be built by merges")
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class _Pieces(dict):
    """Packed ids by piece of text; unknown pieces run through the transducer. A full one starts afresh."""

    def __init__(self, transducer: Transducer, size: int):
        super().__init__()
        self.transducer, self.size = transducer, size

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        ids = self[piece] = self.transducer.encode(piece.encode("utf-8"))
        return ids


class Tokenizer:
    """Encodes texts by a vocabulary and its split pattern; ``remembered`` pieces bound its memory."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN, remembered: int = 300_000):
        self.split = regex.compile(pattern).findall
        self.pieces = _Pieces(Transducer(read_ranks(vocabulary)), remembered)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> str:
        return "".join(decode_stream(np.frombuffer(ids, "<u4").tolist(), self.pieces.transducer.tokens))


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: bytes, pattern: str) -> Tokenizer:
    """One tokenizer per Python worker: later tasks go on with what earlier ones have built."""
    return Tokenizer(vocabulary, pattern)


def decode_stream(ids: Iterable[int], token_bytes: dict[int, bytes], ids_at_once: int = 4096) -> Iterator[str]:
    """Text of a stream of ids, piece by piece.

    A token may end inside a character: the UTF-8 decoder keeps its state from one piece to
    the next.  Bytes that are no UTF-8 come out as U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for some in batched(ids, ids_at_once):
        yield decoder.decode(b"".join(map(token_bytes.__getitem__, some)))
    yield decoder.decode(b"", final=True)


def encode_texts(
    df: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN, text_col: str = "text", keep: list[str] | None = None, decode: bool = False
) -> DataFrame:
    """Add ``ids`` (binary: little-endian unsigned 32-bit token ids) and ``n_tokens`` to every row.

    ``vocabulary`` is the content of a rank file.  Special tokens are ordinary text.  Null and
    empty texts have no tokens.  With ``decode``, ``decoded`` holds the text of the ids again,
    to prove the round trip.
    """

    def make_worker():
        tokenizer = _tokenizer(vocabulary, pattern)

        def work(texts):
            for text in texts:
                ids = tokenizer.encode(text or "")
                yield (ids, len(ids) // ID_BYTES, *([tokenizer.decode(ids)] if decode else []))

        return work

    return map_texts(df, make_worker, "ids binary, n_tokens bigint" + ", decoded string" * decode, text_col, keep)


def decode_ids(
    df: DataFrame, vocabulary: bytes, ids_col: str = "ids", keep: list[str] | None = None
) -> DataFrame:
    """Add ``decoded``, the text of packed token ids, to every row; null ids give an empty text."""

    def make_worker():
        decode = _tokenizer(vocabulary, SPLIT_PATTERN).decode
        return lambda packed: ((decode(ids or b""),) for ids in packed)

    return map_texts(df, make_worker, "decoded string", ids_col, keep)
