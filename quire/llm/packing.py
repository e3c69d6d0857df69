"""Packing token sequences of many lengths into as few full ones as possible.

The plan is made from the number of pieces of each length, at most
``capacity`` numbers however large the corpus is. Open sequences are filled
exactly where one, two or three available lengths add up to the gap; what no
such sum fills takes the longest length that fits. A step of the plan serves
all sequences with the same content at once, so the plan stays small too.
Spark then gives each piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .textarrays import column_bytes, in_steps
from .tokens import library_encoder, with_end

#: Ranks are counted in groups of about this many pieces.
RANKED = 20_000


def exact_sum(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that add up to ``gap``, longest first; none if there are none."""
    if gap < len(left) and left[gap]:
        return [gap]
    lengths = np.flatnonzero(left[: gap + 1])[::-1]

    def pair(total: int, most: int) -> list[int]:
        a = lengths[(lengths <= most) & (2 * lengths >= total) & (lengths < total)]
        b = total - a
        good = (left[a] > 0) & (left[b] > 0) & ((a != b) | (left[a] > 1))
        k = int(np.argmax(good)) if len(good) else 0
        return [int(a[k]), int(b[k])] if len(good) and good[k] else []

    if found := pair(gap, gap):
        return found
    for a in lengths[3 * lengths >= gap]:
        if a < gap - 1:
            left[a] -= 1
            rest = pair(int(gap - a), int(a))
            left[a] += 1
            if rest:
                return [int(a), *rest]
    return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Contents of all sequences: lengths in their order, and how many sequences hold just these."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while len(lengths := np.flatnonzero(left)):
        content, gap = [int(lengths[-1])], capacity - int(lengths[-1])
        left[content[0]] -= 1
        while gap:
            more = exact_sum(left, gap)
            if not more:
                fitting = np.flatnonzero(left[: gap + 1])
                if not len(fitting):
                    break
                more = [int(fitting[-1])]
            for length in more:
                left[length] -= 1
                gap -= length
            content += more
        needed = {length: content.count(length) for length in content}
        again = min(int(left[length]) // n for length, n in needed.items())
        for length, n in needed.items():
            left[length] -= again * n
        plan.append((content, again + 1))
    return plan


def rank_within(pieces: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, a group of any size being counted by many tasks."""
    salts = max(64, pieces.count() // RANKED)
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    counts = salted.groupBy(group, "_salt").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(group, "_salt", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_base"))
    here = Window.partitionBy(group, "_salt").orderBy(*order)
    ranked = salted.withColumn("_place", F.row_number().over(here) - 1).join(bases, [group, "_salt"])
    return ranked.withColumn(name, F.col("_base") + F.col("_place")).drop("_salt", "_base", "_place")


def pack(pieces: DataFrame, order: list[str], capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell pieces apart; pieces equal in them are
    interchangeable. An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    used: dict[int, int] = {}
    slots, first = [], 0
    for number, (content, times) in enumerate(plan_sequences(counts, capacity)):
        each = {length: content.count(length) for length in content}
        offset, seen = 0, dict.fromkeys(each, 0)
        for length in content:
            slots.append((length, used.get(length, 0), times, each[length], seen[length], first, offset))
            seen[length] += 1
            offset += length
        for length, n in each.items():
            used[length] = used.get(length, 0) + n * times
        first += times
    schema = "length long, _from long, _times long, _each long, _nth long, _first long, offset long"
    table = spark.createDataFrame(slots or [], schema)
    # The slots of a length, in the order of its ranks; a piece finds its step by the last start not above its rank.
    steps = table.groupBy("length").agg(F.sort_array(F.collect_set("_from")).alias("_starts"))
    ranked = rank_within(pieces, "length", order, "_rank").join(F.broadcast(steps), "length")
    below = F.expr("aggregate(sequence(1, 32), struct(0 as lo, size(_starts) as hi), (s, i) -> if(s.hi - s.lo <= 1, s, "
                   "if(_starts[int((s.lo + s.hi) / 2)] <= _rank, struct(int((s.lo + s.hi) / 2) as lo, s.hi as hi), "
                   "struct(s.lo as lo, int((s.lo + s.hi) / 2) as hi)))).lo")
    ranked = ranked.withColumn("_from", F.col("_starts")[below]).drop("_starts")
    each = table.select("length", "_from", "_each").distinct()
    ranked = ranked.join(F.broadcast(each), ["length", "_from"])
    ranked = ranked.withColumn("_nth", (F.col("_rank") - F.col("_from")) % F.col("_each"))
    placed = ranked.join(F.broadcast(table.drop("_each")), ["length", "_from", "_nth"])
    sequence = F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))
    return placed.select(*pieces.columns, sequence.alias("sequence_id"), "offset")


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Cut every document's ids, with the end id, into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32, and the ids
    themselves if ``keep_ids``. A null text is an empty one, whose only
    piece is the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary)
        for batch in in_steps(batches, "text"):
            ids, offsets = with_end(*encoder.texts(*column_bytes(batch.column("text"))))
            ids = np.ascontiguousarray(ids, dtype="<u4")
            lengths = np.diff(offsets)
            parts = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), parts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            begin = offsets[row] + piece * capacity
            length = np.minimum(capacity, lengths[row] - piece * capacity)
            checks = [zlib.crc32(ids[a : a + n]) for a, n in zip(begin, length)]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(checks, pa.int64()),
            }
            if keep_ids:
                ends = pa.array(np.append(begin, len(ids)), pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def packed_documents(documents: DataFrame, vocabulary: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with the sequence that holds it and its offset there.

    With ``keep_ids`` also its token ids, which join the pieces only once these have their places.
    """
    pieces = token_pieces(documents, vocabulary, capacity, keep_ids)
    order = ["doc_id", "piece", "ids_crc32"]
    if not keep_ids:
        return pack(materialize(pieces, "token-pieces"), order, capacity)
    pieces = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    placed = pack(pieces.drop("ids"), order, capacity)
    return placed.join(pieces.select("_row", "ids"), "_row").drop("_row")
