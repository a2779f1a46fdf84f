"""Counts that describe a text: words, symbols, capitals and several kinds of repetition.

The counts are taken from whole texts, a block of texts at a time (see
``wordhash``). NULL and empty texts count zero everywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.rows import add_from_text
from strata.llm.wordhash import TextBlock, distinct_per_text, text_blocks

# Characters that mark leftover markup, tables and symbol spam.
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_exclamations", "n_stutters",
)


def block_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts in ``STATISTICS`` for every text of a block.

    ``word_chars``: code points in words. ``n_dup_lines``: lines with a word
    that equal an earlier line. ``n_repeat_words``: words inside runs of eight
    that occur twice or more in the text. ``n_stutters``: words equal to the
    word before.
    """
    data, words, size = block.data, block.words(), block.size

    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[block.offsets[1:]] - total[block.offsets[:-1]]

    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    word_chars = np.bincount(words.text, chars[words.end] - chars[words.start], size)

    after_latin = np.zeros(len(data), dtype=bool)  # second byte of U+00C0 to U+00FF
    after_latin[1:] = data[:-1] == 0xC3
    capitals = ((data >= 65) & (data <= 90)) | (after_latin & (data <= 0x9E))
    small = ((data >= 97) & (data <= 122)) | (after_latin & (data > 0x9E))

    line_text, line_hash = _lines(block, words)
    distinct_lines, _ = distinct_per_text(line_text, line_hash)
    n_lines = np.bincount(line_text, minlength=size)

    at, hashes = words.windows(WINDOW)
    keys = (words.text[at].astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    depth = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(depth, at[twice], 1)
    np.add.at(depth, at[twice] + WINDOW, -1)

    stutter = np.zeros(len(words.hash), dtype=bool)
    stutter[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])

    count = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": per_text(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8))),
        "n_dup_lines": n_lines - np.bincount(distinct_lines, minlength=size),
        "n_repeat_words": np.bincount(words.text[np.cumsum(depth[:-1]) > 0], minlength=size),
        "n_lines": n_lines,
        "n_letters": per_text(capitals | small),
        "n_capitals": per_text(capitals),
        "n_exclamations": per_text(data == 33),
        "n_stutters": np.bincount(words.text[stutter], minlength=size),
    }
    return {name: count[name].astype(np.int64) for name in STATISTICS}


def _lines(block: TextBlock, words) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every line that holds a word."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    start = start[start < len(block.data)]
    text = np.searchsorted(block.offsets, start, side="right") - 1
    end = np.append(start, len(block.data))[1:]
    end = end - ((end > start) & (block.data[end - 1] == 10))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    return text[filled], words.span_hash(start[filled], end[filled])


def statistics(texts: pa.Array) -> list[pa.Array]:
    """A struct array of the counts of every text."""
    parts = [block_statistics(block) for block in text_blocks(texts)]
    columns = [pa.array(np.concatenate([p[name] for p in parts]) if parts else [], pa.int64()) for name in STATISTICS]
    return [pa.StructArray.from_arrays(columns, STATISTICS)]


def with_statistics(rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``rows`` as struct ``row`` beside a struct ``stats`` of the counts of their ``text``."""
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return add_from_text(rows, statistics, f"stats struct<{fields}>", carry=carry)
