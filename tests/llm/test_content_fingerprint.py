"""Content-defined chunks and fingerprints against a byte-by-byte version."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from quire.llm import content_fingerprint as fp

FIELDS = "doc_id long, text string, fingerprint string, range int"


def chunks(data: bytes) -> set[bytes]:
    """Cut with a gear hash that starts anew at every cut."""
    found, at = set(), 0
    while at < len(data):
        rolled, end = 0, min(at + fp.MOST, len(data))
        for i in range(at, end):
            rolled = ((rolled << 1) + int(fp.GEAR[data[i]])) & 0xFFFF
            length = i + 1 - at
            bits = fp.RARE_BITS if length < fp.USUAL else fp.COMMON_BITS
            if length >= fp.LEAST and rolled >> (16 - bits) == 0:
                end = i + 1
                break
        found.add(data[at:end])
        at = end
    return found


def likeness(text: str, other: str) -> float:
    own, others = chunks(text.encode()), chunks(other.encode())
    return sum(map(len, own & others)) / sum(map(len, own)) if own else float(not others)


def made_up_texts() -> list[str | None]:
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("aeioußlmnrst漢") for _ in range(draw.randint(1, 8)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 300))) for _ in range(60)]
    return [*texts, texts[3], texts[3], None, "", "", "a", "a" * 5000, "x" + texts[7]]


def test_documents_match_plain_comparison(spark):
    rows = [(i * 7 % 68, text, "clash", 1) for i, text in enumerate(made_up_texts())]
    rows += [(None, "no id", None, None), (None, None, None, None), (9, "same id", None, None)]
    found = fp.compared_documents(spark.createDataFrame(rows, FIELDS).repartition(3)).collect()
    known = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, r[1] or ""))
    wanted = []
    for row, following in zip(known, known[1:] + known[:1]):
        text, other = row[1] or "", following[1] or ""
        half = len(text) // 2
        changed = text[: len(text) - half] + other[:half]
        wanted.append((row[0], len(text), hashlib.sha256(changed.encode()).hexdigest(), round(likeness(text, changed), 9), round(likeness(text, other), 9)))
    got = [(r["doc_id"], r["n_chars"], r["edited_sha256"], round(r["near_edited"], 9), round(r["near_next"], 9)) for r in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    prints = {}
    for r in found:
        prints.setdefault(r["fingerprint"], set()).add(r["n_chars"])
    assert all(len(sizes) == 1 for sizes in prints.values())


def test_an_insertion_changes_few_chunks():
    text = made_up_texts()[0] * 3
    plain, shifted, other = fp.fingerprints(pa.array([text, "an insertion at the start " + text, made_up_texts()[1]]))
    assert fp.containment(plain, shifted) > 0.9 and fp.containment(plain, other) < 0.1
    assert (fp.from_text(fp.as_text(plain)) == plain).all()


def test_empty_and_single_tables(spark):
    assert fp.compared_documents(spark.createDataFrame([], FIELDS)).count() == 0
    only = fp.compared_documents(spark.createDataFrame([(4, "the only one", None, None)], FIELDS)).collect()
    assert [(r["doc_id"], r["near_next"]) for r in only] == [(4, 1.0)]
