"""Word and shingle hashing over whole Arrow batches of text.

Words are maximal runs of bytes other than the ASCII white-space characters, with A-Z folded to a-z; every
other character is kept as it is.  All texts of a batch are hashed together with a few NumPy passes over
their joined UTF-8 bytes, so the cost per text is small and memory is bounded by the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)  # odd multiplier between byte positions
_STEP_INVERSE = _U(pow(int(_STEP), -1, 1 << 64))

_CODES = np.random.default_rng(20190801).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]

# Bytes that belong to words: all but white space, or only those of ASCII and other letters.
NOT_BLANK = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a bijection)."""
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and its row offsets; NULL counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = _U(1)
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a batch; ``starts[first[i]:first[i + 1]]`` belong to row i.  Starts and ends are byte
    positions in the joined texts."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray
    _sums: np.ndarray
    _shift: np.ndarray

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``length`` bytes (all of a shorter word)."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._shift)


def split_words(column: pa.Array, members: np.ndarray = NOT_BLANK) -> Words:
    data, offsets = text_bytes(column)
    n = len(data)
    word = np.zeros(n + 1, bool)
    word[:n] = members[data]
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = word[:-1]
    starts = np.flatnonzero(word & (~before | breaks))
    ends = np.flatnonzero(before & (~word | breaks))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(_STEP, n), out=sums[1:])
    return Words(starts, ends, np.searchsorted(starts, offsets), offsets, sums, powers(_STEP_INVERSE, n + 1)[starts])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each row's range in them.

    A row with fewer words (but at least one) has one shingle: its whole word sequence.
    """
    n_words = np.diff(words.first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(counts)), counts)
    at = words.first[:-1][row] + np.arange(first[-1]) - first[:-1][row]
    end = words.first[1:][row]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes(), np.zeros(size, np.uint64)])
    for k, factor in enumerate(powers(_U(0xD6E8FEB86659FD93), size + 1)[1:]):
        out += np.where(at + k < end, padded[at + k] * factor, _U(k + 1))
    return mix(out), first


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` successive words, wherever texts begin; there are ``size - 1`` fewer than words."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(_U(0xD6E8FEB86659FD93), size + 1)[1:]):
        out += hashes[k:k + n] * factor
    return mix(out)


def chunks(batches, column: str, max_bytes: int = 1 << 18):
    """Cut record batches so that the texts of a piece hold about ``max_bytes`` at most (a longer text is
    alone), which bounds the working arrays of whatever hashes or encodes the piece."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end
