"""Token ids of a corpus as length-delimited binary records, with a separate index for shuffled reads.

A record file is a run of frames, one per document:

    8 bytes  length of the payload, unsigned, little-endian
    4 bytes  masked CRC-32 of these 8 bytes
    payload  the token ids, little-endian, two bytes each (four where the vocabulary needs them)
    4 bytes  masked CRC-32 of the payload

The index is a Parquet table with a row per document: its file, the frame's
offset and size, and its first id's place among the file's ids.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .textarrays import column_bytes, in_steps
from .tokens import library_encoder, with_end

INDEX_SCHEMA = "doc_id long, file string, part int, offset long, size long, before long"


def masked(data: bytes | memoryview) -> int:
    """CRC-32, turned and shifted so that a checksum of data holding checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join((head, struct.pack("<I", masked(head)), payload, struct.pack("<I", masked(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one frame; raises ValueError if a length or checksum is wrong."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12 : 12 + length]
    if check != masked(record[:8]) or len(record) != length + 16 or masked(payload) != struct.unpack_from("<I", record, 12 + length)[0]:
        raise ValueError("damaged record")
    return payload


def write_records(documents: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Encode all texts, write them in ascending doc_id order, and return the index.

    Files are numbered in the order of their ids; a task that runs again
    writes a new file, and the index names only files of tasks that ended.
    ``folder`` must be shared by all executors.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = library_encoder(vocabulary), TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}.records"
        offset = before = 0
        out = None
        for batch in in_steps(batches, "text"):
            out = out or store.open_output_stream(f"{path}/{name}")
            ids, starts = with_end(*encoder.texts(*column_bytes(batch.column("text"))))
            rows = []
            for a, b in zip(starts, starts[1:]):
                record = frame(ids[a:b].astype(encoder.width).tobytes())
                out.write(record)
                rows.append((offset, len(record), before))
                offset, before = offset + len(record), before + int(b - a)
            offsets, sizes, befores = (pa.array(x, pa.int64()) for x in zip(*rows))
            files, parts = pa.array([name] * len(rows)), pa.array([task.partitionId()] * len(rows), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), files, parts, offsets, sizes, befores],
                names=["doc_id", "file", "part", "offset", "size", "before"],
            )
        if out:
            out.close()

    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return documents.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, width: str = "<u2") -> DataFrame:
    """Read the documents that ``index`` lists back from their files, each by its own offset.

    Returns doc_id, start (ids of all documents before it in the whole
    set), n_tokens and ids_crc32 (of the ids as four-byte integers).
    ``index`` may be any part of the index in any order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            counts, checks = [], []
            for file, offset, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "size"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                source.seek(offset)
                ids = np.frombuffer(unframe(source.read(size)), width)
                counts.append(len(ids))
                checks.append(zlib.crc32(ids.astype("<u4").tobytes()))
            arrays = [batch.column("doc_id"), batch.column("start"), pa.array(counts, pa.int64()), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = index.repartition("file", F.floor(F.col("offset") / (64 << 20))).sortWithinPartitions("file", "offset")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def with_starts(index: DataFrame, width: int = 2) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each one, from the files' totals."""
    files = index.groupBy("part", "file").agg(F.sum((F.col("size") - 16) / width).cast("long").alias("_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_base"))
    return index.join(F.broadcast(bases), "file").withColumn("start", F.col("_base") + F.col("before"))


def tokenized_documents(spark: SparkSession, documents: DataFrame, vocabulary: str) -> DataFrame:
    """Write all documents as token records under the checkpoint folder and return what the files hold.

    A null text gives a record with only the end id. Rows that share a
    doc_id, or have none, each get a record; nulls come first.
    """
    folder = scratch_path(spark, f"token-records-{uuid.uuid4().hex}")
    index = write_records(documents, folder, vocabulary)
    encoder = library_encoder(vocabulary)
    return read_records(with_starts(index, np.dtype(encoder.width).itemsize), folder, encoder.width)
