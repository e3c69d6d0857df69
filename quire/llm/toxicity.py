"""Toxicity scores from hashed word n-grams by FTRL-proximal logistic regression.

A text is the set of its words, word stems (the first five letters), pairs of
neighbouring words and pairs with one word between them, each hashed to one
of 2**BITS weights. FTRL-proximal keeps a learning rate per weight and sets
weights without clear evidence to exactly zero, so what is sent to the tasks
is a short list however many documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .textarrays import column_bytes, in_steps, mix, words

BITS = 20

#: Labelled documents of each class that the model is fitted on, about. A bound on the fit, not on what is scored.
FITTED = 6_000

#: Features in fewer fitted documents are left out. The fit goes over all documents PASSES times, each time TOXIC_TURNS over a toxic one.
LEAST_SEEN, PASSES, TOXIC_TURNS = 3, 3, 3

#: Learning rate (ALPHA, BETA) and the evidence below which a weight is zero (L1).
ALPHA, BETA, L1 = 1.0, 1.0, 4.0

#: The feature that every text has.
ALWAYS = 0

#: Letters and digits of ASCII; bytes from 128 on belong to letters. All others separate words.
LETTER = np.full(256, 0x20, dtype=np.uint8)
for _a, _b, _to in ((0x30, 0x3A, 0x30), (0x41, 0x5B, 0x61), (0x61, 0x7B, 0x61), (0x80, 0x100, 0x80)):
    LETTER[_a:_b] = np.arange(_to, _to + _b - _a)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in no order, and the text of each."""
    data, offsets = column_bytes(texts)
    found, before = words(LETTER[data], offsets)
    coded = found.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if not distinct:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = coded.indices.to_numpy()
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[at]
    stem = np.fromiter((xxhash.xxh3_64_intdigest(w[:5], 1) for w in distinct), np.uint64, len(distinct))[at]
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    parts, owners = [word, stem], [owner, owner]
    for gap in (1, 2):
        inside = owner[:-gap] == owner[gap:] if len(owner) > gap else np.empty(0, bool)
        parts.append(mix(word[:-gap] * np.uint64(3 + gap) + word[gap:])[inside] if len(inside) else np.empty(0, np.uint64))
        owners.append(owner[:-gap][inside] if len(inside) else np.empty(0, np.int64))
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


class Ftrl:
    """FTRL-proximal logistic regression over sets of active features (McMahan et al. 2013)."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk * ALPHA / (BETA + np.sqrt(n))

    def learn(self, active: np.ndarray, label: int) -> None:
        w = self.weights(active)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[active]
        self.z[active] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / ALPHA * w
        self.n[active] = n + error * error


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples: list[tuple[np.ndarray, int]] = []
    for batch in in_steps(batches, "text"):
        found, owner = features(batch.column("text"))
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(batch.num_rows + 1))
        for a, b, label in zip(ends, ends[1:], batch.column("toxic").to_pylist()):
            examples.append((np.unique(np.append(found[order[a:b]], ALWAYS)).astype(np.int32), label))
    seen = np.zeros(1 << BITS, np.int64)
    for active, _ in examples:
        seen[active] += 1
    examples = [(active[seen[active] >= LEAST_SEEN], label) for active, label in examples]
    model, random = Ftrl(), np.random.default_rng(3)
    for _ in range(PASSES):
        for k in random.permutation(len(examples)):
            active, label = examples[k]
            for _ in range(TOXIC_TURNS if label else 1):
                model.learn(active, label)
    weights = model.weights(slice(None))
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_pydict({"feature": pa.array(at), "weight": pa.array(weights[at])})


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is left out of all learning: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_weights(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """All weights of a model fitted on labelled documents that aren't held out.

    Of each class about FITTED documents are drawn by a hash of their id,
    with their whole texts. Without labels of both classes all weights are 0.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    counts = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    weights = np.zeros(1 << BITS)
    if len(counts) < 2:
        return weights
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("toxic") == 1, FITTED / counts[1]).otherwise(FITTED / counts[0])
    drawn = usable.where(part < share)
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    # In a fixed order, so that the weights don't depend on how the rows were dealt out.
    ordered = rows.repartition(1).sortWithinPartitions("doc_id", "toxic", "text")
    model = ordered.select("toxic", "text").mapInArrow(_fit, "feature long, weight double").toPandas()
    weights[model["feature"].to_numpy()] = model["weight"].to_numpy()
    return weights


def with_scores(documents: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` and ``predicted`` to every document. A null or empty text gets the score of a text without any known word."""
    used = np.flatnonzero(weights)
    shared = documents.sparkSession.sparkContext.broadcast((used, weights[used]))
    names = [c for c in documents.columns if c not in ("score", "predicted", "text")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS)
        at, values = shared.value
        table[at] = values
        for batch in in_steps(batches, "text"):
            found, owner = features(batch.column("text"))
            hits = (table[found] != 0) & (found != ALWAYS)
            pairs = np.unique(owner[hits] << BITS | found[hits])
            total = table[ALWAYS] + np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], minlength=batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            arrays = [*(batch.column(n) for n in names), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*names, "score", "predicted"])

    schema = documents.select(*names).schema.add("score", "double").add("predicted", "integer")
    return documents.select(*names, "text").mapInArrow(score, schema)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every document; only its text is read for the score."""
    scored = with_scores(documents.select("doc_id", "text"), fit_weights(documents, labels))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def drop_toxic(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text doesn't look toxic to a model fitted on ``labelled`` texts; equal texts fare alike."""
    weights = fit_weights(labelled, labels)
    key = F.xxhash64("text", F.lit(1)).alias("_a"), F.xxhash64("text", F.lit(2)).alias("_b")
    scored = with_scores(documents.select(*key, "text"), weights)
    toxic = materialize(scored.where("predicted = 1").select("_a", "_b").distinct(), "toxic-texts")
    return documents.withColumns({"_a": key[0], "_b": key[1]}).join(toxic, ["_a", "_b"], "left_anti").select(*documents.columns)
