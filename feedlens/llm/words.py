"""Words of Arrow text columns as NumPy arrays.

Texts are cut into words and hashed as whole arrays of bytes, with no Python
object per word. Hashes are polynomials modulo 2**64 with a final mix: equal
words always agree, different ones almost never.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
ASCII_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words between ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of ASCII letters, digits and all other characters beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
    | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
    | _UPPER
    | (_BYTES >= 0x80)
)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
CHUNK_BYTES = 1 << 20
#: Bytes or words whose powers are kept for hashing.
HASH_BLOCK = 1 << 16


@dataclass
class Words:
    """Words of several texts; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def bytes_of(self, word: int, count: int) -> bytes:
        """``count`` words from ``word`` on, joined by one space."""
        return b" ".join(
            self.data[s:e].tobytes()
            for s, e in zip(self.start[word : word + count], self.end[word : word + count], strict=True)
        )


def chunks(batches, text: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _block_powers(base: int) -> np.ndarray:
    return _powers(base, HASH_BLOCK + 1)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, the same wherever the range lies.

    ``start`` and ``end`` must both rise. Ranges are hashed in blocks, so that a
    very long text takes no more memory than a short one, apart from the result.
    """
    out = np.empty(len(start), np.uint64)
    back = pow(base, -1, 2**64)
    at = 0
    while at < len(start):
        low = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, low + HASH_BLOCK, side="right")))
        size = int(end[to - 1]) - low
        if size <= HASH_BLOCK:
            power, shift_back = _block_powers(base), _block_powers(back)
        else:
            power, shift_back = _powers(base, size + 1), _powers(back, 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((values[low : low + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
        first, last = start[at:to] - low, end[at:to] - low
        out[at:to] = mix((sums[last] - sums[first]) * shift_back[first] + (last - first).astype(np.uint64))
        at = to
    return out


def split_words(column: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Cut each text into its words; a null text has none."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = ASCII_LOWER[data]
    inside = np.concatenate([word_bytes[data], [False]])
    before = np.concatenate([[False], inside[:-1]])
    before[offsets] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = _range_hashes(data, start, end, _BASE)
    return Words(data, start, end, np.searchsorted(start, offsets), hashes)


def window_hashes(words: Words, length: int) -> np.ndarray:
    """The hash of ``length`` words from each word on, across text borders too."""
    start = np.arange(max(0, len(words.hashes) - length + 1))
    return _range_hashes(words.hashes, start, start + length, _WORD_BASE)


def window_starts(words: Words, length: int) -> np.ndarray:
    """The words from which ``length`` words follow in the same text."""
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(words.hashes)) + length <= text_end)
