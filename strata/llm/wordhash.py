"""Words and word windows of Arrow text columns as 64-bit numbers.

A word is a run of bytes other than the space and the control characters tab
to carriage return; those bytes never occur inside a multi-byte UTF-8
character, so the bytes are split without decoding them. Every word gets a
polynomial hash over its bytes, taken from one running sum, so a block of
texts is hashed by a few array operations instead of a Python loop. Equal
words have equal hashes in every task; different words collide with a
probability of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class TextBlock:
    """Some consecutive texts of a column: their UTF-8 bytes and where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.size = len(offsets) - 1

    def words(self, lower: bool = False) -> Words:
        return Words(self, lower)


class Words:
    """The words of a block in text order: byte ``start`` and ``end`` (exclusive) in the
    block, ``hash``, and ``first[i]:first[i + 1]`` as the words of text ``i``."""

    def __init__(self, block: TextBlock, lower: bool):
        data, n = block.data, len(block.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = _IS_WORD[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = block.offsets[(block.offsets > 0) & (block.offsets < n)]
        begins[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_VALUES[lower][data] * _power(_BASE, n), out=self._sums[1:])
        self.hash = self.span_hash(self.start, self.end)
        self.first = np.searchsorted(self.start, block.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(block.size), self.counts)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end`` (exclusive), equal for equal bytes."""
        return mix((self._sums[end] - self._sums[start]) * _power(_INVERSE, len(self._sums))[start])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``width`` words within one text."""
        n = len(self.hash) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[width - 1:])
        sums = np.full(len(at), width, dtype=np.uint64)
        for k in range(width):
            sums = (sums + self.hash[at + k]) * np.uint64(_BASE)
        return at, mix(sums)


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``block_bytes``; a longer text is a block
    of its own. NULL counts as the empty text."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        done = 0
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        _, at, data = chunk.buffers()
        offsets = np.frombuffer(at, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        while done < len(chunk):
            stop = int(np.searchsorted(offsets, offsets[done] + block_bytes, side="right")) - 1
            stop = min(max(stop, done + 1), len(chunk), done + 0xFFFF)
            yield TextBlock(data[offsets[done]:offsets[stop]], offsets[done:stop + 1] - offsets[done], done)
            done = stop


def distinct_per_text(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 48-bit values of every text, ascending within it."""
    keys = np.unique((text.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)))
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(0xFFFFFFFFFFFF)
