"""Token ids in seekable compressed files.

A file is a run of independent zstandard frames over one stream of unsigned
32-bit little-endian ids, then a skippable frame with the documents' ids and
lengths, then the seek table of the public seekable format: compressed size,
size and checksum (low half of XXH64) of each frame.  Any zstandard tool can
decompress a whole file; a reader of a few documents decompresses their frames only.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import shared_work_dir
from ledgerline.llm.storage import stored
from ledgerline.llm.text import slices
from ledgerline.llm.tokens import WORD_VOCABULARY, vocabulary_path, word_encoder

FRAME_BYTES = 1 << 20
END_ID = 1
INDEX_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
#: Stands for a document without an id.
NO_ID = -(1 << 63)
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("tokens", "<i8")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents one after another; ``close`` adds index and seek table."""

    def __init__(self, file, frame_bytes: int = FRAME_BYTES, level: int = 3):
        self.file, self.frame_bytes = file, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.waiting = bytearray()
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.waiting += ids
        while len(self.waiting) >= self.frame_bytes:
            self._frame(self.frame_bytes)

    def _frame(self, size: int) -> None:
        data = bytes(self.waiting[:size])
        del self.waiting[:size]
        packed = self.compressor.compress(data)
        self.file.write(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))

    def close(self) -> None:
        if self.waiting:
            self._frame(len(self.waiting))
        index = self.compressor.compress(np.array(self.documents, _DOCUMENT).tobytes())
        self.file.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = np.array(self.frames, _ENTRY).tobytes() + struct.pack("<IBI", len(self.frames), 0x80, FOOTER_MAGIC)
        self.file.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)


class TokenFile:
    """Reads documents of one file by their place in it."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or flags != 0x80:
            raise ValueError("not a seekable token file")
        table = 9 + count * _ENTRY.itemsize
        self.frames = np.frombuffer(file.read_at(table - 9, size - table), _ENTRY)
        self.packed_at = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        self.frame_at = np.concatenate([[0], np.cumsum(self.frames["size"], dtype=np.int64)])
        at = int(self.packed_at[-1])
        index = file.read_at(size - table - 8 - at - 8, at + 8)
        self.documents = np.frombuffer(zstandard.ZstdDecompressor().decompressobj().decompress(index), _DOCUMENT)
        self.document_at = np.concatenate([[0], 4 * np.cumsum(self.documents["tokens"])])
        self.kept: tuple[int, bytes] = (-1, b"")

    def _frame(self, k: int) -> bytes:
        if self.kept[0] != k:
            packed = self.file.read_at(int(self.frames["packed"][k]), int(self.packed_at[k]))
            data = zstandard.ZstdDecompressor().decompress(packed)
            if _checksum(data) != self.frames["checksum"][k]:
                raise ValueError(f"frame {k} is damaged")
            self.kept = (k, data)
        return self.kept[1]

    def read(self, place: int) -> bytes:
        """Ids of the document at ``place``, decompressing only its frames."""
        start, end = int(self.document_at[place]), int(self.document_at[place + 1])
        first = int(np.searchsorted(self.frame_at, start, side="right")) - 1
        parts = []
        while start < end:
            data, at = self._frame(first), int(self.frame_at[first])
            parts.append(data[start - at : end - at])
            start, first = at + len(data), first + 1
        return parts[0] if len(parts) == 1 else b"".join(parts)


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` and write one file for each range of ``doc_id``, in ascending order.

    Null texts count as empty; each document ends with ``end_id``.  Rows without
    a ``doc_id`` come first; rows that share one stay apart, side by side.
    Returns the stored list of files: part, path, tokens and
    ``start``, the ids in all files before it.  Only listed files count: what a
    lost or repeated task attempt wrote has another name and is never read.
    """
    spark = documents.sparkSession
    end = int(end_id).to_bytes(4, "little")
    system, base = pafs.FileSystem.from_uri(folder)
    system.create_dir(base, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        part = TaskContext.get().partitionId()
        system, base = pafs.FileSystem.from_uri(folder)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        with system.open_output_stream(f"{base}/{name}", compression=None) as file:
            writer = TokenFileWriter(file)
            for batch in slices(batches, "text"):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    writer.add(doc_id, encoder.encode(text) + end)
            writer.close()
        tokens = sum(count for _, count in writer.documents)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "tokens": [tokens]})

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "part long, path string, tokens long"), "token-file-list")
    start, rows = 0, []
    for file in files.orderBy("part").collect():  # a row for each file
        rows.append((file["part"], file["path"], file["tokens"], start))
        start += file["tokens"]
    return spark.createDataFrame(rows, "part long, path string, tokens long, start long")


def read_token_files(files: DataFrame, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids before it in all files)
    and ids.  With ``doc_ids``, only frames that hold those are decompressed."""
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = pafs.FileSystem.from_uri(row["path"])
                with system.open_input_file(path) as handle:
                    file = TokenFile(handle)
                    names = file.documents["doc_id"]
                    places = np.arange(len(names)) if wanted is None else np.flatnonzero(np.isin(names, wanted))
                    # A batch ends after 4 MB of ids or 1000 documents.
                    steps = np.cumsum(4 * file.documents["tokens"][places]) // (4 << 20) + np.arange(len(places)) // 1000
                    for part in np.split(places, np.flatnonzero(np.diff(steps)) + 1):
                        if len(part):
                            yield pa.RecordBatch.from_pydict({
                                "doc_id": pa.array(names[part], pa.int64(), mask=names[part] == NO_ID),
                                "start": pa.array(row["start"] + file.document_at[part] // 4, pa.int64()),
                                "ids": pa.array([file.read(k) for k in part.tolist()], pa.binary()),
                            })

    return files.repartition(max(1, files.count()), "part").mapInArrow(read, "doc_id long, start long, ids binary")


def run_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and summarise what the files give back."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_work_dir(spark, "token-files")
    files = write_token_files(documents, folder, vocabulary_path(tokenizer_dir, WORD_VOCABULARY))
    return read_token_files(files).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
