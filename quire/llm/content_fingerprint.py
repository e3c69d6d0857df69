"""Document fingerprints by content-defined chunks.

A rolling gear hash over the last sixteen bytes decides where a text is cut,
so an insertion only changes the chunks that it touches. Cuts are normalised:
up to the usual length they need a rare hash, from there on a common one. A
fingerprint is the set of a text's chunk digests with their lengths; how much
of one text stands in another is read from the two fingerprints alone.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import column_bytes, in_steps, mix

#: Bytes in a chunk: at least, usually, at most. The hash covers the last LEAST bytes, so it never reaches over a cut.
LEAST, USUAL, MOST = 16, 32, 128

#: Leading zero bits of the hash that make a cut before and after the usual length.
RARE_BITS, COMMON_BITS = 6, 4

#: A random 16-bit value for each byte.
GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)

#: The lowest bits of a fingerprint's entry hold the length of the chunk, the others its digest.
LENGTH_BITS = np.uint64(8)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte the end of the chunk that would start there, within its text."""
    rolled, reach = GEAR[data], 1
    while reach < LEAST:  # each step doubles the bytes that the hash covers
        longer = rolled.copy()
        longer[reach:] += rolled[:-reach] << np.uint16(reach)
        rolled, reach = longer, reach * 2
    size = len(data)

    def next_cut(bits: int) -> np.ndarray:
        """For each position the first cut at or behind it; a cut lies behind its byte."""
        cuts = np.flatnonzero(rolled >> np.uint16(16 - bits) == 0) + 1
        counts = np.zeros(size + 2, np.int64)
        counts[cuts + 1] = 1
        return np.append(cuts, size + MOST)[np.cumsum(counts)[: size + 1]]

    starts = np.arange(size)
    rare = next_cut(RARE_BITS)[np.minimum(starts + LEAST, size)]
    common = next_cut(COMMON_BITS)[np.minimum(starts + USUAL, size)]
    ends = np.where(rare < starts + USUAL, rare, np.minimum(common, starts + MOST))
    return np.minimum(ends, np.repeat(offsets[1:], np.diff(offsets)))


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """The distinct chunks of each text: digest and length in one 64-bit number, ascending. None for an empty text."""
    data, offsets = column_bytes(texts)
    jump, raw, digest = chunk_ends(data, offsets).tolist(), data.tobytes(), xxhash.xxh3_64_intdigest
    found = []
    for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        digests, lengths = [], []
        while at < end:
            to = jump[at]
            digests.append(digest(raw[at:to]))
            lengths.append(to - at)
            at = to
        entries = np.array(digests, np.uint64) >> LENGTH_BITS << LENGTH_BITS | np.array(lengths, np.uint64)
        found.append(np.unique(entries))
    return found


def containment(own: np.ndarray, other: np.ndarray) -> float:
    """The share of a text, by length of its distinct chunks, whose chunks the other one has too.

    An empty text is like an empty one only.
    """
    if not len(own):
        return float(not len(other))
    lengths = own & np.uint64((1 << int(LENGTH_BITS)) - 1)
    place = np.searchsorted(other, own)
    place[place == len(other)] = 0
    return float(lengths[other[place] == own].sum() / lengths.sum()) if len(other) else 0.0


def as_text(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype(">u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many of the first characters of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every row with the one behind it in its range; a range ends with a copy of the row that follows it."""
    held = None
    for batch in in_steps(batches, "text"):
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        held = rows.slice(rows.num_rows - 1)
        texts = [t or "" for t in rows.column("text").to_pylist()]
        prints = fingerprints(rows.column("text"))
        wanted = [i for i, copied in enumerate(rows.column("copied").to_pylist()[:-1]) if not copied]
        changed = [edited(texts[i], texts[i + 1]) for i in wanted]
        for low in range(0, len(wanted), 1024):
            part, news = wanted[low : low + 1024], changed[low : low + 1024]
            new_prints = fingerprints(pa.array(news, pa.large_string()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").take(pa.array(part, pa.int64())),
                "n_chars": pa.array([len(texts[i]) for i in part], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in news], pa.string()),
                "fingerprint": pa.array([as_text(prints[i]) for i in part], pa.string()),
                "edited_fingerprint": pa.array(map(as_text, new_prints), pa.string()),
                "near_edited": pa.array([containment(prints[i], new) for i, new in zip(part, new_prints)], pa.float64()),
                "near_next": pa.array([containment(prints[i], prints[i + 1]) for i in part], pa.float64()),
            })


def compared_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how much of the text each of two others holds.

    In descending order of doc_id (nulls last, equal ids by text) every
    document is compared with the next one, the last with the first, and
    with its own text after its last half gave way to the start of the next
    document. Ranges of ids are dealt to tasks, each with the first row of the
    range behind it, so texts are shuffled once. Null texts count as empty;
    an empty table gives no rows; further columns are ignored.
    """
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    share = [i / ranges for i in range(1, ranges + 1)]
    cuts = rows.agg(F.percentile_approx("key", share, 10 * ranges)).first()[0]
    # Read downwards, each of these keys starts a range; the highest one starts the whole order.
    starts = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        """The range of a row. The first row of a range also ends the range before it."""
        at = np.searchsorted(starts, keys.to_numpy())
        pairs = np.stack([at, (at + 1) % len(starts)], axis=1).tolist()
        return pd.Series([pair if opens else pair[:1] for pair, opens in zip(pairs, (starts[at] == keys).tolist())])

    dealt = rows.withColumn("ranges", ranges_of("key")).select("doc_id", "text", "key", F.posexplode("ranges").alias("copied", "range"))
    dealt = dealt.repartition("range").sortWithinPartitions("range", "copied", F.desc("key"), "text")
    dealt = dealt.select("doc_id", "text", F.col("copied").cast("boolean").alias("copied"))
    fields = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.mapInArrow(_report, fields)
