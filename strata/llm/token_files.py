"""Token ids of a corpus in bit-packed files.

Every id takes as many bits as the largest id of the vocabulary needs. A file
holds blocks of 65,536 ids, each packed on its own from the lowest bit up,
then the byte offset of every block, then three 64-bit numbers: bits per id,
ids and blocks. A reader finds the block of any id from the offsets and
unpacks it with a few array operations.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.remembered import Remembered
from strata.llm.shards import new_file, open_file
from strata.llm.storage import stored
from strata.llm.wordhash import TextBlock, text_blocks
from strata.session import fresh_dir

BLOCK_IDS = 1 << 16
REMEMBERED_WORDS = 1_000_000
ENCODED_BYTES = 1 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` of each id, one after the other."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    single = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(single.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed data."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{bits // 8}", count=n).astype(np.uint32)
    single = np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=n * bits, bitorder="little")
    return single.reshape(n, bits).astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class PackedWriter:
    def __init__(self, file: NativeFile, bits: int):
        self.file, self.bits, self.offsets, self.size = file, bits, [0], 0
        self.waiting = np.zeros(0, dtype=np.uint32)

    def write(self, ids: np.ndarray) -> None:
        self.waiting = np.concatenate([self.waiting, ids.astype(np.uint32)])
        while len(self.waiting) >= BLOCK_IDS:
            self._block(BLOCK_IDS)

    def _block(self, n: int) -> None:
        data = pack(self.waiting[:n], self.bits)
        self.file.write(data)
        self.offsets.append(self.offsets[-1] + len(data))
        self.size += n
        self.waiting = self.waiting[n:]

    def finish(self) -> None:
        if len(self.waiting):
            self._block(len(self.waiting))
        end = [self.bits, self.size, len(self.offsets) - 1]
        self.file.write(np.array(self.offsets + end, dtype="<i8").tobytes())


class PackedReader:
    """Random access to the ids of a packed file."""

    def __init__(self, file: NativeFile):
        self.file, length = file, file.size()
        file.seek(length - 24)
        self.bits, self.size, blocks = np.frombuffer(file.read(24), dtype="<i8").tolist()
        file.seek(length - 24 - 8 * (blocks + 1))
        self.offsets = np.frombuffer(file.read(8 * (blocks + 1)), dtype="<i8")
        self._last = (-1, np.zeros(0, dtype=np.uint32))

    def read(self, start: int, n: int) -> np.ndarray:
        blocks = range(start // BLOCK_IDS, (start + max(n, 1) - 1) // BLOCK_IDS + 1) if n else []
        parts = [self._block(k)[max(start - k * BLOCK_IDS, 0):start + n - k * BLOCK_IDS] for k in blocks]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)

    def _block(self, k: int) -> np.ndarray:
        if self._last[0] != k:
            self.file.seek(int(self.offsets[k]))
            data = self.file.read(int(self.offsets[k + 1] - self.offsets[k]))
            self._last = (k, unpack(data, self.bits, min(BLOCK_IDS, self.size - k * BLOCK_IDS)))
        return self._last[1]


class WordEncoder:
    """A tokenizer that never joins characters across white space, so every distinct word is
    encoded once. ``model`` is the text of a file of the tokenizers library."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.memory = Remembered(REMEMBERED_WORDS)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and how many each text has."""
        words = block.words()
        keys, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
        data = block.data.tobytes()

        def search(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = first[places]
            texts = [data[a:b].decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            counts = np.array([len(ids) for ids in found])
            return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=counts.sum()), counts

        ids, counts = self.memory.encode(keys, place, search)
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, total[words.first[1:]] - total[words.first[:-1]]


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of a Python worker, which remembers words from one task to the next."""
    return WordEncoder(model)


def write_token_files(docs: DataFrame, model: str, end_id: int, folder: str) -> DataFrame:
    """Encode all texts in ascending ``doc_id`` order, one file for each range of ids.

    Returns the index: ``file``, ``doc_id``, ``first`` (position in the file) and
    ``n_tokens``, which counts the ``end_id`` after each document. NULL and
    empty texts have the end id alone. Rows without a ``doc_id`` come first,
    rows with the same one in the order of their texts.
    """
    from tokenizers import Tokenizer

    bits = max(Tokenizer.from_str(model).get_vocab_size() - 1, end_id, 1).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        name, encoder, first = f"tokens-{TaskContext.get().partitionId():06d}.ids", word_encoder(model), 0
        with new_file(folder, name) as file:
            writer = PackedWriter(file, bits)
            for batch in batches:
                for block in text_blocks(batch.column("text"), ENCODED_BYTES):
                    ids, counts = encoder.encode(block)
                    writer.write(np.insert(ids, np.cumsum(counts), end_id))
                    counts = counts + 1
                    yield pa.record_batch([
                        pa.array([name] * block.size), batch.column("doc_id").slice(block.first, block.size),
                        pa.array(first + np.cumsum(counts) - counts), pa.array(counts)],
                        names=["file", "doc_id", "first", "n_tokens"])
                    first += int(counts.sum())
            writer.finish()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, "file string, doc_id long, first long, n_tokens long"), "token-index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids back: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and the checksum ``ids_crc32`` of the ids as 32-bit numbers."""
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()  # one row a file
    before = dict(zip([r.file for r in sizes], np.cumsum([0, *(r.n for r in sizes)]).tolist(), strict=False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            start, crc = [], []
            for file, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens")), strict=True):
                if file != name:
                    name, reader = file, PackedReader(open_file(folder, file))
                start.append(before[file] + first)
                crc.append(zlib.crc32(reader.read(first, n).astype("<u4").tobytes()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(start, pa.int64()), batch.column("n_tokens"),
                                   pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and read them back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    folder = f"{fresh_dir(spark, 'token-files')}/files"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return read_token_files(write_token_files(docs, model, 1, folder), folder)
