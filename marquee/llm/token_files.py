"""Token ids in compressed byte planes, with a chunk index.

A token file is a folder of two Parquet tables.  ``chunks`` holds the ids of
runs of whole documents in ascending key order.  Ids are cut into blocks of
``BLOCK`` and each block is transposed into four byte planes, so that the rarely
changing high bytes lie together, and each plane is compressed with zstandard.
``index`` says for each chunk how many ids come before it, and so where any
document lies without reading other chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.words import SPACES, SpanHash, text_slices

BLOCK = 1 << 16
CHUNK_IDS = 1 << 19
LEVEL = 3
END_ID = 2
# Pieces whose ids a worker remembers.
REMEMBERED = 2_000_000

# Classes of bytes: 0 white space, 1 letter, 2 digit, 3 other ASCII, 4 not told apart, 9 inside a character.
_CLASS = np.full(256, 3, dtype=np.uint8)
_CLASS[SPACES] = 0
_CLASS[[*range(65, 91), *range(97, 123), 0xC3]] = 1
_CLASS[48:58] = 2
_CLASS[0x80:0xC0] = 9
_CLASS[[0xC2, *range(0xC4, 0x100)]] = 4
_ONE_RUN = re.compile(rb" ?(?:(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")


def _byte_letters() -> dict[int, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones as they are, others from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: b if b in visible else next(hidden) for b in range(256)}


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of each piece.

    The tokenizer splits a text before it merges bytes.  Where white space
    follows other characters, or letters, digits and punctuation meet, it
    always splits, so the ids of a text are those of its pieces in a row.  Added
    tokens such as an end marker may span such places; texts that hold one are
    encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.start = self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _piece(self, piece: bytes) -> list[int]:
        if _ONE_RUN.fullmatch(piece):
            return [t.id for t in self.model.tokenize(piece.decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.forget()
        found = [self._piece(p) for p in pieces]
        length = np.array([len(x) for x in found], dtype=np.int64)
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], dtype=np.uint32)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.start = np.concatenate([self.start, start])[order]
        self.length = np.concatenate([self.length, length])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and how many each text has."""
        ids, n = self._encode_pieces(data, offsets)
        if self.added is None:
            return ids, n
        raw, edges = data.tobytes(), offsets.tolist()
        whole = [i for i in range(len(n)) if self.added.search(raw, edges[i], edges[i + 1])]
        if not whole:
            return ids, n
        parts = np.split(ids, np.cumsum(n)[:-1])
        for i in whole:
            text = raw[edges[i]:edges[i + 1]].decode()
            parts[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.concatenate(parts), np.array([len(x) for x in parts], dtype=np.int64)

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kind = _CLASS[data]
        kind[:-1][(data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))] = 4
        for _ in range(3):
            inside = np.flatnonzero(kind[1:] == 9) + 1
            kind[inside] = kind[inside - 1]
        before, after = kind[:-1], kind[1:]
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = (before != after) & (before > 0) & (before < 4) & (after < 4) & ((data[:-1] != 39) | (after == 0))
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        code, pieces = pd.factorize(SpanHash(data).of(start, end))
        if len(self.known) + len(pieces) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, pieces)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != pieces if len(self.known) else pieces == pieces)
        if len(new):
            first = np.empty(len(pieces), dtype=np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            raw = data.tobytes()
            self._learn(pieces[new], [raw[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
            at = np.searchsorted(self.known, pieces)
        where = at[code]
        length = self.length[where]
        ends = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.repeat(self.start[where] - ends[:-1], length) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.searchsorted(start, offsets)])


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def pack_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of each block of ids, block after block."""
    press = zstandard.ZstdCompressor(level=LEVEL)
    planes = []
    for at in range(0, len(ids), BLOCK):
        block = ids[at:at + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [press.compress(np.ascontiguousarray(block[:, i]).tobytes()) for i in range(4)]
    return planes


def unpack_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    press = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(press.decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[at:at + 4], axis=1).reshape(-1).view("<u4") for at in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


_CHUNK = "part int, chunk int, n_ids long, doc_ids array<long>, lengths array<int>, planes array<binary>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode every text with the byte-level tokenizer file ``tokenizer`` and write the ids to the new folder ``path``.

    Documents lie in ascending key order, each followed by ``end_id``.  Keys are
    whole numbers; documents with equal keys lie in any order.  A null text is
    an empty one and holds the end id alone.  Other columns are ignored.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, lengths, ids = [], [], []

        def full() -> pa.RecordBatch:
            every = np.concatenate(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([len(every)], pa.int64()),
                pa.array([np.concatenate(keys)], pa.list_(pa.int64())),
                pa.array([np.concatenate(lengths)], pa.list_(pa.int32())),
                pa.array([pack_planes(every)], pa.list_(pa.binary()))],
                names=["part", "chunk", "n_ids", "doc_ids", "lengths", "planes"])

        for batch in batches:
            names = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, data, offsets in text_slices(batch.column(1)):
                found, n = encoder.encode(data, offsets)
                keys.append(names[first:last])
                lengths.append((n + 1).astype(np.int32))
                ids.append(np.insert(found, np.cumsum(n), end_id))
                if sum(map(len, ids)) >= CHUNK_IDS:
                    yield full()
                    chunk, keys, lengths, ids = chunk + 1, [], [], []
        if keys:
            yield full()

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encoded, _CHUNK).write.option(
        "compression", "none").parquet(f"{path}/chunks")
    spark = docs.sparkSession
    chunks = spark.read.parquet(f"{path}/chunks").select("part", "chunk", "n_ids")
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("of_part"))
    # One row for each task that wrote chunks: few enough for one running sum.
    parts = parts.select("part", (F.sum("of_part").over(Window.orderBy("part")) - F.col("of_part")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    chunks.withColumn("inside", inside).join(parts, "part").select(
        "part", "chunk", "n_ids", (F.col("before") + F.col("inside")).alias("start")).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids before it), n_tokens, and ids as little-endian 32-bit numbers."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["start", "doc_ids", "lengths", "planes"]).to_pylist():
                ids = unpack_planes(row["planes"])
                length = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(length)
                where = pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - length), pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(length), [None, where, pa.py_buffer(ids.tobytes())])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    chunks, index = spark.read.parquet(f"{path}/chunks"), spark.read.parquet(f"{path}/index")
    return chunks.join(index.drop("n_ids"), ["part", "chunk"]).mapInArrow(
        decoded, "doc_id long, start long, n_tokens long, ids binary")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
