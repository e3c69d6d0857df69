"""A reproducible shuffle of a whole corpus into shards, computed from row numbers.

Row number r of n moves to position P(r), where P is a keyed Feistel network
over the next power of four, applied again while the result is n or more
(cycle walking). P is a permutation of 0..n-1, so position p lies in shard
``p % shards`` at slot ``p // shards``: shard sizes differ by one row at
most, slots have no gaps, and both can be computed for any row, and the row
for any shard and slot, without a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .row_numbers import number_rows
from .textarrays import mix

STEPS = 6


def _walk(x: np.ndarray, n: int, seed: int, backwards: bool) -> np.ndarray:
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, STEPS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))

    def once(v: np.ndarray) -> np.ndarray:
        left, right = v >> half, v & mask
        if backwards:
            for key in keys[::-1]:
                left, right = right ^ (mix(left ^ key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (mix(right ^ key) & mask)
        return (left << half) | right

    moved = once(np.asarray(x, dtype=np.uint64))
    while (outside := moved >= n).any():
        moved[outside] = once(moved[outside])
    return moved.astype(np.int64)


def positions(row_numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The shuffled position of each row number below ``n``."""
    return _walk(row_numbers, n, seed, backwards=False)


def row_at(shard: np.ndarray, slot: np.ndarray, n: int, shards: int, seed: int = 0) -> np.ndarray:
    """The row number that lies at each slot of each shard."""
    return _walk(np.asarray(slot) * shards + np.asarray(shard), n, seed, backwards=True)


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row.

    Rows are numbered in the order of ``order``; rows equal in it are
    interchangeable. Nulls order first. An empty table stays empty. Columns
    of ``rows`` named shard or slot are replaced.
    """
    numbered = number_rows(rows.drop("shard", "slot"), order, "_row")
    n = numbered.count()
    schema = T.StructType([f for f in numbered.schema if f.name != "_row"])
    schema = schema.add("shard", "integer").add("slot", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = positions(batch.column("_row").to_numpy(), n, seed)
            kept = batch.drop_columns(["_row"])
            arrays = [*kept.columns, pa.array(at % shards, pa.int32()), pa.array(at // shards, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept.schema.names, "shard", "slot"])

    return numbered.mapInArrow(place, schema)


def shard_documents(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Deal all documents over shards: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    Only a short digest of each text is shuffled: its UTF-8 size plus one
    and its CRC-32 (a null text counts as empty). ``law`` names what the
    dealing keeps equal, the rows of the shards; with another shard count
    most rows would move, so ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digests = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = assign_shards(digests, ["doc_id", "text_crc32", "size"], shards, seed)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
