"""Removal of long passages that stand more than once in a corpus, by prefix-free parsing.

Every start of a ``length``-byte string picks a trigger: the place with the
lowest rolling hash among the next starts, as many as ``reach`` tells. The
same string picks the same trigger wherever it stands, and starts that follow
each other mostly share one, so they form a phrase. This is the parse of prefix-free parsing
with phrases of bounded length, and like there only distinct phrases are
compared. But no suffix arrays are built and nothing is ordered: whether a
string stands elsewhere too doesn't depend on its place in an order, so
phrases are grouped by hashes of the text around their trigger. Equal ones
settle all their starts at once, and a phrase whose surroundings stand
nowhere else drops out. What remains, phrases that differ somewhere near, is
cut into quarters and compared again down to single starts.

All comparisons are counts of hashes, which Spark sums before it shuffles,
so a passage that a third of all documents share burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import discard, materialize
from .textarrays import column_bytes, in_steps, mix

#: Bytes under the rolling hash.
ROLL = 16

#: Bytes of text hashed or cut at once: each takes about forty while its trigger is sought.
STEP = 256 << 10

CELL = "doc_id long, at int, first int, last int, core long, whole long"


def reach(length: int) -> int:
    """How many starts a trigger is chosen from: the largest power of two whose hashes all lie in ``length`` bytes.

    So equal strings pick equal triggers, whatever stands around them.
    """
    if length < ROLL:
        raise ValueError(f"repeated strings are found from {ROLL} bytes on, not {length}")
    return 1 << (length - ROLL + 1).bit_length() - 1


def triggers(data: np.ndarray, among: int) -> np.ndarray:
    """For each byte, the place of the lowest rolling hash among the next ``among`` places (the first of equal ones)."""
    rolled = data.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8):
        after = np.zeros_like(rolled)
        after[:-step] = rolled[step:]
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + after)
    lowest = (rolled & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    step = 1
    while step < among:
        np.minimum(lowest[:-step], lowest[step:], out=lowest[:-step])
        step *= 2
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first start, last start and trigger of every phrase."""
    rows = np.flatnonzero(np.diff(offsets) >= length)
    if not len(rows):
        return (np.empty(0, np.int64),) * 4
    found = triggers(data, reach(length))
    parts = []
    for row in rows:
        begin, end = offsets[row], offsets[row + 1] - length + 1
        own = found[begin:end]
        firsts = np.concatenate(([0], np.flatnonzero(np.diff(own)) + 1))
        lasts = np.append(firsts[1:], len(own)) - 1
        parts.append((np.full(len(firsts), row), firsts + begin, lasts + begin, own[firsts]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _keys(data: memoryview, trigger: int, first: int, last: int, cell: int, length: int) -> tuple[int, int]:
    """Hashes of what all starts of a cell have in common, and of all that its own starts cover.

    Cells lie on a grid counted back from the trigger, so equal strings
    always fall into the same cells.
    """
    near = (trigger - last) // cell * cell
    core = xxhash.xxh3_64_intdigest(data[trigger - near : trigger - near - cell + 1 + length], seed=near)
    whole = xxhash.xxh3_64_intdigest(data[first : last + length], seed=(trigger - first) << 16 | (trigger - last))
    return core, whole


def _cells(rows: list[tuple], names: str) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(names.split())
    kinds = {"at": pa.int32(), "first": pa.int32(), "last": pa.int32(), "text": pa.binary()}
    arrays = []
    for name, values in zip(names.split(), columns):
        if name in ("core", "whole"):
            arrays.append(pa.array(np.array(values, np.uint64).view(np.int64)))
        else:
            arrays.append(pa.array(values, kinds.get(name, pa.int64())))
    return pa.RecordBatch.from_arrays(arrays, names=names.split())


def _parsed(length: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text", STEP):
            data, offsets = column_bytes(batch.column("text"))
            view, ids, rows = memoryview(data), batch.column("doc_id").to_pylist(), []
            for row, first, last, trigger in zip(*(x.tolist() for x in phrases(data, offsets, length))):
                begin = int(offsets[row])
                core, whole = _keys(view, trigger, first, last, reach(length), length)
                rows.append((ids[row], trigger - begin, first - begin, last - begin, core, whole))
            yield _cells(rows, "doc_id at first last core whole")

    return parse


def _contents(length: int):
    """Cut out the text that open phrases cover; places then count from the start of that text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text", STEP):
            data, offsets = column_bytes(batch.column("text"))
            rows = []
            for row, (doc, open_phrases) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("open").to_pylist())):
                begin = int(offsets[row])
                for p in open_phrases:
                    end = max(p["last"] + length, p["at"])
                    rows.append((doc, p["at"], p["first"], p["last"], p["first"], data[begin + p["first"] : begin + end].tobytes()))
            yield _cells(rows, "doc_id at first last base text")

    return cut


def _quarters(cell: int, length: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "at", "first", "last", "base", "text"]
        for batch in in_steps(batches, "text", STEP):
            rows = []
            for doc, at, first, last, base, text in zip(*(batch.column(n).to_pylist() for n in names)):
                view = memoryview(text)
                low = first
                while low <= last:
                    high = min(last, at - (at - low) // cell * cell)
                    core, whole = _keys(view, at - base, low - base, high - base, cell, length)
                    own = text[low - base : max(high + length, at) - base]
                    rows.append((doc, at, low, high, core, whole, low, own))
                    low = high + 1
            yield _cells(rows, "doc_id at first last core whole base text")

    return split


def _shared(cells: DataFrame, name: str) -> DataFrame:
    """The cells whose core stands elsewhere too."""
    cores = cells.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    return materialize(cells.join(cores, "core"), name)


def _decided(shared: DataFrame, name: str, final: bool = False) -> DataFrame:
    """What follows for cells with a shared core, written once for the next comparison and for the result.

    ``settled``: all that the cell covers stands elsewhere. ``compared``:
    other cells have the same core but differ, so the parts are compared
    next, unless this comparison is the ``final`` one; of equal cells one is
    enough for that, and only it keeps its text.
    """
    place = F.struct("doc_id", "at", "first")
    wholes = shared.groupBy("core", "whole").agg((F.count("*") > 1).alias("settled"), F.min(place).alias("one"))
    mixed = wholes.groupBy("core").agg((F.count("*") > 1).alias("mixed"))
    compared = F.lit(False) if final else F.col("mixed") & (F.col("one") == place)
    joined = shared.join(wholes.join(mixed, "core"), ["core", "whole"]).withColumn("compared", compared).where("settled or compared")
    carried = [F.when(F.col("compared"), F.col(c)).alias(c) for c in ("base", "text") if c in shared.columns]
    level = materialize(joined.select("doc_id", "at", "first", "last", *carried, "settled", "compared"), name)
    discard(shared)
    return level


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """doc_id and ``spans``, ordered and apart, of the bytes that ``length``-byte strings standing elsewhere too cover."""
    cell = reach(length)
    texts = documents.select("doc_id", "text")
    parsed = materialize(texts.mapInArrow(_parsed(length), CELL), "phrases")
    shared = _shared(parsed, "shared-phrases")
    discard(parsed)
    level = _decided(shared, "decided-phrases", cell == 1)
    found = [level.where("settled").select("doc_id", "first", "last")]
    waiting = level.where("compared").groupBy("doc_id").agg(F.collect_list(F.struct("at", "first", "last")).alias("open"))
    rows, contents = texts.join(waiting, "doc_id"), _contents(length)
    while cell > 1:
        cell = max(1, cell // 4)
        quarters = _quarters(cell, length)
        # The first cells are cut in the same Python worker that takes out the contents of their phrases.
        split = quarters if contents is None else (lambda batches, cut=contents, split=quarters: split(cut(batches)))
        cells, contents = rows.mapInArrow(split, CELL + ", base long, text binary"), None
        level = _decided(_shared(cells, "shared-cells"), "decided-cells", cell == 1)
        found.append(level.where("settled").select("doc_id", "first", "last"))
        rows = level.where("compared").select("doc_id", "at", "first", "last", "base", "text")
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    ordered = every.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(F.col("first").alias("a"), (F.col("last") + length).alias("b")))).alias("spans"))
    return ordered


def _cut_out(names: list[str], as_text: bool):
    """Cut the spans out of each text; as text, characters cut in two go from both sides."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "_text", STEP):
            data, offsets = column_bytes(batch.column("_text"))
            kept, removed, runs = [], [], []
            for row, spans in enumerate(batch.column("_spans").to_pylist()):
                text = data[offsets[row] : offsets[row + 1]]
                parts, end, gone, n = [], 0, 0, 0
                for span in spans or []:
                    if span["a"] > end or not n:
                        parts.append(text[end : span["a"]])
                        n += 1
                        end = span["a"]
                    gone += max(0, span["b"] - end)
                    end = max(end, span["b"])
                parts.append(text[end:])
                if as_text:
                    kept.append("".join(p.tobytes().decode("utf-8", "ignore") for p in parts))
                else:
                    kept.append(b"".join(p.tobytes() for p in parts))
                removed.append(gone)
                runs.append(n)
            rest = pa.array(kept, pa.string() if as_text else pa.binary())
            arrays = [*(batch.column(n) for n in names), rest, pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*names, "_kept", "n_removed", "n_spans"])

    return cut


def without_repeats(documents: DataFrame, keep: list[str], length: int = 400, as_text: bool = False) -> DataFrame:
    """The columns ``keep`` of every document, what remains of it (``_kept``), n_removed and n_spans.

    Each byte goes that a ``length``-byte string covers which starts at any
    other place of the corpus, the same document included; the first copy
    goes like the others. Strings are judged on the texts as given. A null
    text is an empty one. What remains is binary, or with ``as_text`` a string
    without the characters of which a cut leaves only some bytes. doc_id should tell documents apart: rows that share
    one lose what either would lose, rows without one lose nothing.
    """
    spans = repeated_spans(documents, length).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    rows = documents.select(*keep, F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    joined = rows.join(spans, F.col("_id") == F.col("_doc"), "left").select(*keep, "_text", "_spans")
    schema = documents.select(*keep).schema.add("_kept", "string" if as_text else "binary").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(_cut_out(keep, as_text), schema)


def repeat_report(documents: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the remaining text of every document.

    In that text, U+FFFD stands for a character of which a cut left only some bytes.
    """
    cut = without_repeats(documents, ["doc_id"], length)
    size = (F.octet_length("_kept") + F.col("n_removed")).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("_kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("_kept").cast("string")).alias("text"))


def drop_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """The documents with repeated passages cut out of their texts, and n_chars to match.

    A character of which a cut leaves only some bytes goes too.
    """
    keep = [c for c in documents.columns if c not in ("text", "n_chars")]
    cut = without_repeats(documents, keep, length, as_text=True).withColumnRenamed("_kept", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)
