"""Token ids of a corpus as a compact binary table that can be read by document.

Documents are stored in ascending doc_id order as rows of about 256,000 token
ids. A row holds the ids as one array of 16-bit (or 32-bit) little-endian
integers. Where each document ends in that array, and which doc_id it has, are
two ascending sequences kept as Elias-Fano codes, which take about two bits
and the logarithm of the mean gap for each document. The rows are written as
Parquet, so the table can live in any store that Spark writes to.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from leaguebook.llm.words import return_memory, segment_hashes, text_slices, utf8
from leaguebook.session import run_dir

BLOCK_IDS = 1 << 18
SAMPLE = 64
_CODE = "struct<length:long,low_bits:int,low:binary,high:binary,samples:binary>"
BLOCK_SCHEMA = (f"shard int, block int, start long, n_ids long, id_bytes int, null_ids long, first_id long, last_id long, "
                f"doc_ids {_CODE}, ends {_CODE}, ids binary")


class EliasFano:
    """An ascending sequence of non-negative integers in near-minimal space.

    The low bits of each value are packed; the high bits are a bit vector in
    which value i sets bit ``(value >> low_bits) + i``. The position of every
    64th set bit is kept, so one value is read without scanning the rest.
    """

    def __init__(self, length: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.length, self.low_bits = length, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @staticmethod
    def encode(values: np.ndarray) -> dict:
        """The code's fields, for values below 2**63 in ascending order."""
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        low_bits = max(0, ((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        places = np.arange(low_bits, dtype=np.uint64)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        low = ((values[:, None] >> places) & np.uint64(1)).astype(np.uint8)
        return {"length": n, "low_bits": low_bits, "low": np.packbits(low, bitorder="little").tobytes(),
                "high": np.packbits(high, bitorder="little").tobytes(), "samples": ones[::SAMPLE].astype("<u4").tobytes()}

    def __getitem__(self, i: int) -> int:
        """Value i, by select on the high bits between two samples."""
        k, rest = divmod(i, SAMPLE)
        first = int(self.samples[k]) // 8
        last = int(self.samples[k + 1]) // 8 + 1 if k + 1 < len(self.samples) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[first:last], bitorder="little")) + 8 * first
        one = int(ones[np.searchsorted(ones, self.samples[k]) + rest])
        at = i * self.low_bits
        chunk = int.from_bytes(self.low[at // 8:(at + self.low_bits + 7) // 8].tobytes(), "little")
        return ((one - i) << self.low_bits) | ((chunk >> (at % 8)) & ((1 << self.low_bits) - 1))

    def values(self) -> np.ndarray:
        """All values, as unsigned 64-bit integers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.length]
        high = (ones - np.arange(self.length)).astype(np.uint64) << np.uint64(self.low_bits)
        bits = np.unpackbits(self.low, bitorder="little")[:self.length * self.low_bits].reshape(self.length, self.low_bits)
        return high | (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_VISIBLE = np.array([0x21 <= b <= 0x7E or 0xC3 <= b <= 0xC8 for b in range(256)])  # ASCII, and first bytes of Latin letters
_AFTER_LETTER = np.array([b == 10 or 0x21 <= b <= 0x7E for b in range(256)]) & ~_LETTER


class WordwiseEncoder:
    """Token ids of whole texts by a byte-level BPE tokenizer that never joins words, or words and punctuation.

    Texts are cut where such a tokenizer starts a new token in any case:
    before the blank in front of a word, behind an ASCII word, and behind a
    single line feed. Each distinct piece is encoded once and remembered, so
    ids are the same as for the uncut text. Special tokens in a text count as
    ordinary characters.
    """

    def __init__(self, tokenizer_json: str, end_id: int, max_remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.id_type = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.max_remembered = max_remembered
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[int, int] = {}  # hash of a piece to its row in ``first`` and ``count``
        self.ids, self.first, self.count = np.zeros(0, self.id_type), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.recent_hash, self.recent_row = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20, np.int64)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as packed integers; none for NULL."""
        data, bounds = utf8(texts)
        if not len(data):
            return [b""] * len(texts)
        padded = np.concatenate((np.full(2, 32, np.uint8), data, np.zeros(1, np.uint8)))
        before, earlier, following = padded[1:-2], padded[:-3], padded[3:]
        cut = ((data == 32) & _VISIBLE[following]) | (_LETTER[before] & _AFTER_LETTER[data]) | ((before == 10) & ~_SPACE[earlier] & _VISIBLE[data])
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        rows = self._rows(data, starts, segment_hashes(data, starts))
        sizes = self.count[rows]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.first[rows] - ends + sizes, sizes) + np.arange(ends[-1])]
        limits = np.concatenate(([0], ends))[np.searchsorted(starts, bounds)]
        return [ids[a:b].tobytes() for a, b in zip(limits, limits[1:])]

    def _rows(self, data: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Row of each piece; pieces met for the first time are encoded and stored."""
        if len(self.rows) > self.max_remembered:
            self._forget()
        slots = (hashes >> np.uint64(44)).astype(np.int64)
        rows = self.recent_row[slots]
        late = np.flatnonzero((self.recent_hash[slots] != hashes) | (len(self.rows) == 0))
        distinct, at, back = np.unique(hashes[late], return_index=True, return_inverse=True)
        found = np.fromiter((self.rows.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(found < 0)
        ends = np.append(starts[1:], len(data))
        pieces = [data[starts[k]:ends[k]].tobytes().decode("utf-8") for k in late[at[new]]]
        codes = [c.ids for c in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        found[new] = np.arange(len(new)) + len(self.rows)
        self.rows.update(zip(distinct[new].tolist(), found[new].tolist()))
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(sizes) - sizes))
        self.count = np.concatenate((self.count, sizes))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(codes), self.id_type, int(sizes.sum()))))
        rows[late] = found[back]
        self.recent_hash[slots[late]], self.recent_row[slots[late]] = hashes[late], rows[late]
        return rows


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the token table to ``path``.

    Each document ends with ``end_id``; a NULL or empty text is that id alone.
    Rows are in ascending order of doc_id, then text, NULL ids first; repeated
    rows are all stored. ``tokenizer_file`` defaults to ``byte_bpe_50k.json``
    in the folder named by TOKENIZER_DIR and is read where the job is started.
    """
    tokenizer_json = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = WordwiseEncoder(tokenizer_json, end_id), TaskContext.get().partitionId()
        end, width = np.array([end_id], dtype=encoder.id_type).tobytes(), encoder.id_type.itemsize
        ids, doc_ids, size, start, block = [], [], 0, 0, 0

        def packed() -> pa.RecordBatch:
            known = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
            first = int(known[0]) if len(known) else None
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "start": start, "n_ids": size, "id_bytes": width,
                "null_ids": len(doc_ids) - len(known), "first_id": first, "last_id": int(known[-1]) if len(known) else None,
                "doc_ids": EliasFano.encode(known.astype(np.uint64) - np.uint64((first or 0) % (1 << 64))),
                "ends": EliasFano.encode(np.cumsum([len(x) // width for x in ids])), "ids": b"".join(ids)}], schema=_BLOCK)

        for batch in batches:
            for part in text_slices(batch, max_bytes=1 << 20):
                for doc_id, code in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                    ids.append(code + end)
                    doc_ids.append(doc_id)
                    size += len(ids[-1]) // width
                    if size >= BLOCK_IDS:
                        yield packed()
                        ids, doc_ids, start, size, block = [], [], start + size, 0, block + 1
        if ids:
            yield packed()
        del encoder
        return_memory()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path))


_CODE_ARROW = pa.struct([("length", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])
_BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
                    ("null_ids", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
                    ("doc_ids", _CODE_ARROW), ("ends", _CODE_ARROW), ("ids", pa.binary())])


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """For every stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    The checksum is over all of the document's ids, its end included, as
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    in_order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))  # a row for each written partition
              .select("shard", F.coalesce(F.sum("n_ids").over(in_order), F.lit(0)).alias("before")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, f"<u{row.id_bytes}").astype("<u4")
                ends = EliasFano(**_fields(row.ends)).values().astype(np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                first = 0 if pd.isna(row.first_id) else int(row.first_id)
                known = EliasFano(**_fields(row.doc_ids)).values().astype(np.int64) + first
                yield pd.DataFrame({
                    "shard": row.shard, "doc_id": pd.array([None] * int(row.null_ids) + known.tolist(), dtype="Int64"),
                    "within": starts + row.start, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]})

    read = blocks.mapInPandas(documents, "shard int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("within") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def _fields(code: object) -> dict:
    return dict(code) if isinstance(code, dict) else code.asDict()


def read_ids(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """Token ids of the documents with this id, reading only the rows that can hold it."""
    found = []
    rows = spark.read.parquet(path).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))).orderBy("shard", "block")
    for row in rows.toLocalIterator():
        known, ends = EliasFano(**row.doc_ids.asDict()), EliasFano(**row.ends.asDict())
        ids, low, high = np.frombuffer(row.ids, f"<u{row.id_bytes}"), 0, known.length
        while low < high:  # the first document that isn't below doc_id
            middle = (low + high) // 2
            low, high = (middle + 1, high) if known[middle] + row.first_id < doc_id else (low, middle)
        while low < known.length and known[low] + row.first_id == doc_id:
            at = low + row.null_ids
            found.append(ids[ends[at - 1] if at else 0:ends[at]].tolist())
            low += 1
    return found


def token_offsets(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token table of ``docs`` to a new folder and return its boundaries as read back."""
    path = run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file)
    return read_boundaries(docs.sparkSession, path)
