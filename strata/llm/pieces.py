"""SentencePiece encoding with a unigram Viterbi search, and decoding.

A text gets a leading space and is cut into the pieces whose log scores have
the highest sum. The pieces lie in a double-array trie over their UTF-8 bytes.
A character that no piece covers is spelled out in byte pieces. Decoding joins
the pieces, turns whitespace markers into spaces and drops the leading one;
it gives back every text exactly.

No piece spans the place between a character and a following space, so a text
falls into independent units, each a word with the spaces before it. Each
distinct unit is searched once and remembered, all new ones of a block of texts
side by side.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from strata.llm.remembered import Remembered
from strata.llm.rows import add_from_text
from strata.llm.wordhash import TextBlock, mix, text_blocks

MARKER = "▁"
SPACE = 0x20
UNKNOWN_PENALTY = 10.0
REMEMBERED_UNITS = 1_000_000
ENCODED_BYTES = 1 << 20


class DoubleArrayTrie:
    """Keys as paths through two arrays: byte ``c`` leads from ``node`` to
    ``base[node] + c + 1`` if ``check`` names ``node`` there."""

    def __init__(self, keys: dict[bytes, int]):
        children: dict[bytes, list[int]] = {b"": []}
        for key in sorted(keys):
            for n in range(len(key)):
                below = children.setdefault(key[:n], [])
                if not below or below[-1] != key[n]:
                    below.append(key[n])
            children.setdefault(key, [])
        size = 8 * len(children) + 1024
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        self.check[0] = 0
        taken, nodes, free, wide = bytearray(size), {b"": 0}, 1, 0
        taken[0] = 1
        for prefix in sorted(children, key=len):
            node, codes = nodes.pop(prefix), children[prefix]
            self.value[node] = keys.get(prefix, -1)
            if not codes:
                self.base[node] = size  # leads out of the array
                continue
            while taken[free]:
                free += 1
            # Single children fill the gaps; the search for several never goes back.
            base = free - codes[0] - 1 if len(codes) == 1 else max(wide, free)
            while len(codes) > 1 and any(taken[base + c + 1] for c in codes):
                base += 1
            wide = base if len(codes) > 1 else wide
            self.base[node] = base
            for c in codes:
                taken[base + c + 1] = 1
                self.check[base + c + 1] = node
                nodes[prefix + bytes([c])] = base + c + 1

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The next node of each path, or -1."""
        to = np.minimum(self.base[node] + byte + 1, len(self.check) - 1)
        return np.where(self.check[to] == node, to, -1)


class Vocabulary:
    """Pieces with log scores, read from a SentencePiece model.

    A model that stores merge ranks instead of log scores gets the scores that
    Zipf's law gives a piece of that rank.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], special: Sequence[bool]):
        """``special`` marks control, unknown and byte pieces, which no text matches."""
        whole = {p: i for i, p in enumerate(pieces)}
        self.bytes_id = np.array([whole.get(f"<0x{b:02X}>", 0) for b in range(256)], dtype=np.int32)
        normal = [i for i, hidden in enumerate(special) if not hidden and pieces[i]]
        score = np.array(scores, dtype=np.float64)
        if all(float(score[i]).is_integer() for i in normal):
            rank = np.arange(1, len(normal) + 1)
            score[normal] = -np.log(rank) - np.log((1 / rank).sum())
        self.score = score
        self.unknown = score[normal].min() - UNKNOWN_PENALTY
        text = {i: pieces[i].replace(MARKER, " ").encode() for i in normal}
        if any(b" " in t.lstrip(b" ") for t in text.values()):
            raise ValueError("a piece with a space after another character can't be searched word by word")
        self.trie = DoubleArrayTrie({t: i for i, t in text.items()})
        spelled = {int(i): bytes([b]) for b, i in enumerate(self.bytes_id) if i}
        parts = [text.get(i, spelled.get(i, b"")) for i in range(len(pieces))]
        self.ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        self.letters = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.memory = Remembered(REMEMBERED_UNITS)

    @classmethod
    def read(cls, model_file: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                   [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The piece ids of every text; none for a NULL or empty one."""
        found = [self._encode(block) for block in text_blocks(texts, ENCODED_BYTES)]
        ids = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int32)
        counts = np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int64)
        return _lists(pa.array(ids, pa.int32()), counts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts that lists of piece ids stand for."""
        flat = ids.flatten().to_numpy()
        size = np.diff(self.ends)[flat]
        letters = self.letters[_ranges(self.ends[flat], size)]
        ends = np.concatenate([[0], np.cumsum(size)])[np.asarray(ids.offsets) - ids.offsets[0].as_py()]
        texts = [letters[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.array([t[1:].decode("utf-8", "replace") for t in texts], pa.string())

    def _encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        filled = np.diff(block.offsets) > 0
        begin = block.offsets[:-1][filled]
        data = np.insert(block.data, begin, SPACE)  # the leading space of every text
        begin = begin + np.arange(len(begin))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(block.size, np.int64)

        space = data == SPACE
        cut = np.concatenate([[True], space[1:] & ~space[:-1]])
        cut[begin] = True
        start = np.flatnonzero(cut)
        size = np.diff(np.append(start, len(data)))
        keys, first, unit = np.unique(_unit_keys(data, start, size), return_index=True, return_inverse=True)

        def search(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = first[places]
            return self._search(data[_ranges(start[at], size[at])], size[at])

        pieces, counts = self.memory.encode(keys, unit, search)
        per_text = np.zeros(block.size, dtype=np.int64)
        per_text[filled] = np.add.reduceat(counts, np.searchsorted(start, begin))
        return pieces, per_text

    def _search(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of consecutive units of ``size`` bytes, and how many each unit has."""
        end = np.cumsum(size)
        unit_start, unit_end = np.repeat(end - size, size), np.repeat(end, size)
        starts_char = (data & 0xC0) != 0x80
        at = np.flatnonzero(starts_char)
        char_end = np.append(at[1:], len(data))

        # Every piece at every character, and an unknown character where no piece covers it alone.
        source, target, piece = [], [], []
        origin, place, node = at, at, np.zeros(len(at), np.int64)
        alone = np.zeros(len(data), dtype=bool)
        next_char = np.zeros(len(data), dtype=np.int64)
        next_char[at] = char_end
        while len(place):
            node = self.trie.step(node, data[place].astype(np.int64))
            live = node >= 0
            origin, place, node = origin[live], place[live] + 1, node[live]
            hit = self.trie.value[node] >= 0
            source.append(origin[hit])
            target.append(place[hit])
            piece.append(self.trie.value[node[hit]])
            alone[origin[hit & (place == next_char[origin])]] = True
            inside = place < unit_end[origin]
            origin, place, node = origin[inside], place[inside], node[inside]
        lost = at[~alone[at]]
        source, target = np.concatenate([*source, lost]), np.concatenate([*target, next_char[lost]])
        piece = np.concatenate([*piece, np.full(len(lost), -1)])
        gain = np.where(piece >= 0, self.score[piece], self.unknown)

        # Forward through the units, all at the same distance from their starts.
        # ``end`` of one unit is the start of the next, so ends are kept one unit apart.
        apart = np.repeat(np.arange(len(size)), size)
        depth = source - unit_start[source]
        order = np.argsort(depth, kind="stable")
        source, target, piece, gain = source[order], target[order], piece[order], gain[order]
        start_slot, end_slot = source + apart[source], target + apart[source]
        best = np.full(len(data) + len(size), -np.inf)
        best[end - size + np.arange(len(size))] = 0
        back = np.full(len(best), -1)
        for edges in np.split(np.arange(len(order)), np.flatnonzero(np.diff(depth[order])) + 1):
            total = best[start_slot[edges]] + gain[edges]
            better = total > best[end_slot[edges]]
            best[end_slot[edges[better]]] = total[better]
            back[end_slot[edges[better]]] = edges[better]

        ids = np.full(len(data), -1, dtype=np.int32)
        slot = end + np.arange(len(size))
        while len(slot):
            edge = back[slot]
            slot = start_slot[edge]
            known = piece[edge] >= 0
            ids[source[edge[known]]] = piece[edge[known]]
            spelled = edge[~known]
            letters = _ranges(source[spelled], target[spelled] - source[spelled])
            ids[letters] = self.bytes_id[data[letters]]
            slot = slot[source[edge] > unit_start[source[edge]]]
        return ids[ids >= 0], np.add.reduceat((ids >= 0).astype(np.int64), end - size)


def _unit_keys(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    block = TextBlock(data, np.array([0, len(data)]), 0)
    return block.words().span_hash(start, start + size) ^ mix(size.astype(np.uint64))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, carry: list[str] | None = None) -> DataFrame:
    """Every document as struct ``row`` with its ``pieces``, their number ``n_pieces`` and
    ``restored``: whether decoding them gives back the text (NULL counts as empty)."""
    def encode(texts: pa.Array) -> list[pa.Array]:
        pieces, restored = [], []
        step = 500
        for k in range(0, len(texts), step):
            part = texts.slice(k, step)
            ids = vocabulary.encode(part)
            pieces.append(ids)
            restored.append(pa.compute.equal(vocabulary.decode(ids), part.fill_null("").cast(pa.string())))
        ids = pa.concat_arrays(pieces) if pieces else pa.array([], pa.list_(pa.int32()))
        same = pa.concat_arrays(restored) if restored else pa.array([], pa.bool_())
        return [ids, pa.compute.list_value_length(ids), same]

    return add_from_text(docs, encode, "pieces array<int>, n_pieces int, restored boolean", carry=carry)


def default_model(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, Vocabulary.read(default_model()), ["doc_id"]).select(
        "row.doc_id", "pieces", "n_pieces", "restored")
