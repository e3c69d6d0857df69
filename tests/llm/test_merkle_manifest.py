"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quire.llm.merkle_manifest import verified_documents

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    values = [*row[:4], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(level: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the siblings before and after its ancestors, level by level."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, place in enumerate(at):
            start = place // 8 * 8
            paths[i].append((level[start:place], level[place + 1 : start + 8]))
            at[i] = place // 8
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


def plain(rows: list[tuple]) -> list[tuple]:
    key = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    found = sorted(((r[2], r[0], leaf(r, r[4]), leaf(r, r[4] and r[4].replace("Q", "q"))) for r in rows), key=lambda r: (key(r[0]), key(r[1]), r[2:]))
    groups: dict = {}
    for lang, doc_id, own, changed in found:
        groups.setdefault(lang, []).append((doc_id, own, changed))
    trees = [tree([own for _, own, _ in group]) for group in groups.values()]
    root, above = tree([top for top, _ in trees])
    result = []
    for group, (top, paths), upper in zip(groups.values(), trees, above):
        for (doc_id, own, folded), path in zip(group, paths):
            for before, after in path + upper:
                folded = digest("".join([*before, folded, *after]))
            proof = digest("".join("".join(before + after) for before, after in path + upper))
            result.append((doc_id, own, top, root, proof, folded, folded == root))
    return sorted(result, key=str)


def documents(count: int, langs: list[str | None]) -> list[tuple]:
    rows = [(i, f"s{i % 3}", langs[i * i % len(langs)], i, f"text Q{i}" if i % 4 else f"täxt {i}", "clash") for i in range(count)]
    return rows[1:] + rows[:1]


CASES = {
    "one row": documents(1, ["en"]),
    "one language": documents(9, ["en"]),
    "only lone leaves": [(i, None, f"l{i}", None, None, None) for i in range(10)],
    "more than one block": documents(4200, ["en", "en", "en", "en", "en", "en", "en", None, "de"]),
    "nulls and repeated rows": documents(70, ["en", None, "é", "z"]) + documents(20, ["en"]) * 2 + [(None, None, None, None, None, None)] * 3 + [(5, "", "", 0, "", "")],
}


@pytest.mark.parametrize("name", CASES)
def test_manifest_matches_plain_tree(spark, name):
    found = verified_documents(spark.createDataFrame(CASES[name], FIELDS).repartition(3), F.replace("text", F.lit("Q"), F.lit("q")))
    assert sorted(map(tuple, found.collect()), key=str) == plain(CASES[name])


def test_manifest_of_an_empty_table(spark):
    assert verified_documents(spark.createDataFrame([], FIELDS), F.col("text")).count() == 0
