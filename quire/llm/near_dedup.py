"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A document is the set of its word shingles. Its sketch (Dahlgaard, Knudsen
and Thorup 2017) fills fixed places in rounds: in each round every shingle
falls into a place by a hash, and a place keeps the lowest hash of its first
round with any; after as many rounds as there are places, each further round
fills one given place, so none stays empty. Two sketches agree in a place
with the probability of the sets' similarity. Documents agreeing in all
places of a band are candidates; families of candidates are then searched for
true links on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import components
from .textarrays import column_bytes, complete_groups, in_steps, mix, spans, words

#: Documents with a similarity of 0.85 miss each other in all bands about once in a million pairs, at 0.8 once in 20,000.
BANDS, PLACES_PER_BAND = 24, 5

#: Shingles compared in one block of a family.
BLOCK_SHINGLES = 4_000_000

#: Lower-case forms of the bytes A to Z; all others stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles of ``size`` words.

    A text with fewer words has one shingle of them all, one without words none.
    """
    data, offsets = column_bytes(texts)
    found, before = words(LOWER[data], offsets)
    coded = found.dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes = known[coded.indices.to_numpy()] if len(found) else np.empty(0, np.uint64)
    rows = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rows = mix(rows * np.uint64(3) + hashes[k : k + len(rows)])
    sets = []
    for a, b in zip(before, before[1:]):
        if b - a >= size:
            sets.append(np.unique(rows[a : b - size + 1]))
        else:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())] * int(b > a), np.uint64))
    return sets


def sketches(sets: list[np.ndarray], places: int) -> np.ndarray:
    """One sketch of ``places`` values for each set; the values of an empty set are all the highest."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full(len(sets) * places, empty)
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * places):
        if not len(values):
            break
        drawn = mix(values ^ mix(np.array([turn + 1], np.uint64)))
        place = (drawn % np.uint64(places)).astype(np.int64) if turn < places else np.full(len(drawn), turn - places)
        np.minimum.at(table, owner * places + place, (np.uint64(turn) << np.uint64(48)) | (drawn >> np.uint64(16)))
        open_sets = (table.reshape(-1, places) == empty).any(axis=1)
        still = open_sets[owner]
        values, owner = values[still], owner[still]
    return table.reshape(-1, places)


def _digests(size: int):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            values = sketches(sets, BANDS * PLACES_PER_BAND).reshape(len(sets), BANDS, PLACES_PER_BAND)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(PLACES_PER_BAND):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
            bands = [own if len(s) else None for own, s in zip(keys.view(np.int64).tolist(), sets)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "same": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64())),
            })

    return digest


def links_in_family(sets: list[np.ndarray], percent: int, across: int = 0) -> np.ndarray:
    """For each set, the lowest set reachable by links of at least ``percent`` similarity.

    Walks from set to set; each step counts the shingles that one set shares
    with all others at once, and the walk ends when all sets are reached.
    With ``across``, only links between the first so many sets and the rest count.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    fresh = np.diff(flat[order]) != 0
    starts = np.concatenate(([0], np.flatnonzero(fresh) + 1))
    counts = np.diff(np.append(starts, len(flat)))
    numbers = np.empty(len(flat), np.int32)
    numbers[order] = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    begin = np.cumsum(sizes) - sizes
    del flat, order, fresh
    # Where the holders of each shingle stand that a set is compared with: for the first sets the rest, and the other way round.
    sides = [(starts, counts)] * 2
    if across:
        early = np.add.reduceat(holders < across, starts, dtype=np.int64)
        sides = [(starts, early), (starts + early, counts - early)]
    root = np.full(len(sets), -1)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        while waiting and (root < 0).any():
            x = waiting.pop()
            own = numbers[begin[x] : begin[x] + sizes[x]]
            at, held = sides[x < across]
            shared = np.bincount(holders[spans(at[own], held[own])], minlength=len(sets))
            new = np.flatnonzero((root < 0) & (100 * shared >= percent * (sizes + sizes[x] - shared)))
            root[new] = first
            waiting.extend(new.tolist())
    return root


def _check_families(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in complete_groups(batches, ["family", "low", "high"]):
            ids = family.column("doc_id").to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in family.column("shingles")]
            blocks = family.column("block").to_numpy()
            root = links_in_family(sets, percent, int(np.count_nonzero(blocks != blocks[-1])))
            yield pa.RecordBatch.from_pydict({"a": pa.array(ids), "b": pa.array(ids[root])})

    return check


def _sets_of(size: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "family", "blocks")), sets], names=["doc_id", "family", "blocks", "shingles"])

    return sets_of


def block_pairs(shingles: DataFrame, block: int) -> DataFrame:
    """Deal the sets of large families to pairs of blocks, ``low`` and ``high``, in which they are compared.

    ``tied`` sets are known to be linked with each other, so they only meet
    the others; these meet all sets of their family. Each kind has blocks of
    its own with about ``block`` shingles, and no pair holds more than two.
    """
    n = F.octet_length("shingles") / 8
    count = lambda rows: F.ceil(F.coalesce(F.sum(F.when(rows, n)), F.lit(0)) / block).cast("int")
    sizes = shingles.groupBy("family").agg(count(~F.col("tied")).alias("loose"), count(F.col("tied")).alias("fixed")).where("loose > 0")
    dealt = shingles.join(F.broadcast(sizes), "family")
    place = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.greatest(blocks, F.lit(1))).cast("int")
    dealt = dealt.withColumn("block", F.when(F.col("tied"), F.col("loose") + place(F.col("fixed"))).otherwise(place(F.col("loose"))))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, if(tied, loose, loose + fixed) - 1)")))
    return dealt.select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "shingles")


def linked_documents(documents: DataFrame, size: int = 3, percent: int = 85, block: int = BLOCK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Two documents are linked when the similarity of their shingle sets is at
    least ``percent`` in a hundred; component_id is the smallest doc_id
    reachable by links. A document without words has no links. Rows that
    share a doc_id count as one document; one without doc_id has a null
    component and is kept.

    A family too large for one block is cut into several. Each block also
    gets the family's first document; whatever a block doesn't tie to it
    is then compared with the whole family, two blocks at a time, so that no
    link is lost and a task's memory doesn't grow with the family.
    """
    digests = materialize(documents.select("doc_id", "text").mapInArrow(_digests(size), "doc_id long, n_shingles long, same binary, bands array<long>"), "sketches")
    sets = digests.where("same is not null and doc_id is not null").groupBy("same")
    sets = materialize(sets.agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")), "distinct-sets")
    met = sets.select("node", F.explode("bands").alias("key"))
    shared = met.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    families = components(met.join(shared, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))
    members = families.join(sets.select("node", "n"), "node")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    members = members.join(sizes, "root").select(F.col("node").alias("doc_id"), F.col("root").alias("family"), "blocks")
    texts = documents.select("doc_id", "text").join(members, "doc_id")
    shingles = materialize(texts.mapInArrow(_sets_of(size), "doc_id long, family long, blocks int, shingles binary"), "family-shingles")
    home = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every = F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")

    def checked(rows: DataFrame) -> DataFrame:
        dealt = rows.select("family", "low", "high", "block", "doc_id", "shingles").repartition("family", "low", "high")
        dealt = dealt.sortWithinPartitions("family", "low", "high", "block", "doc_id")
        return dealt.mapInArrow(_check_families(percent), "a long, b long")

    at_home = shingles.where("doc_id <> family").withColumn("block", home)
    guides = shingles.where("doc_id = family").select("*", every)
    first = at_home.unionByName(guides).withColumns({"low": F.col("block"), "high": F.col("block")})
    links = materialize(checked(first), "links")
    if shingles.where("blocks > 1").isEmpty():
        roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    else:
        tied = components(links).select(F.col("node").alias("doc_id"), "root")
        wide = shingles.where("blocks > 1").join(tied, "doc_id", "left").withColumn("tied", F.coalesce(F.col("root") == F.col("family"), F.lit(False)))
        roots = components(links.unionByName(checked(block_pairs(wide, block))))
    linked = sets.select("same", "node").join(roots, "node", "left").select("same", F.coalesce("root", "node").alias("root"))
    joined = digests.select("doc_id", "n_shingles", "same").join(linked, "same", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates, and the one with the smallest doc_id of each group of them.

    Rows that share a doc_id stay or go together.
    """
    dropped = linked_documents(documents, size, percent).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
