"""The sensitive-span model learns spans from labelled detections and reads plain-language criteria."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.operators import entities as ent

FIRST = ["Alma", "Boris", "Cleo", "Dario", "Edda", "Femi", "Gita", "Hugo"]
LAST = ["Varga", "Lindqvist", "Okafor", "Moreau", "Tanaka", "Silva", "Novak", "Reyes"]
FILLER = ["the", "report", "was", "sent", "after", "review", "by", "office", "staff", "today"]


def _page(doc: int):
    """A made-up page with one person and one e-mail address, and the spans that label them."""
    first, last = FIRST[doc % 8], LAST[(doc * 3) % 8]
    mail = f"{first.lower()}.{last.lower()}{doc}@mail.example.test"
    pre = " ".join(FILLER[(doc + k) % 10] for k in range(4))
    text = f"{pre} {first} {last} wrote to {mail} about {FILLER[doc % 10]} items."
    person_start = len(pre) + 1
    person_end = person_start + len(first) + 1 + len(last)
    mail_start = text.index(mail)
    return (doc, 0, text), [(doc, 0, person_start, person_end, "PERSON"), (doc, 0, mail_start, mail_start + len(mail), "EMAIL")]


def test_criteria_are_read_into_labels():
    assert ent.criteria_labels("Names and e-mail addresses") == ("EMAIL", "PERSON")
    assert ent.criteria_labels("IP addresses, postal addresses, dates of birth") == ("DATE_OF_BIRTH", "IP_ADDRESS", "ADDRESS")
    assert ent.criteria_labels("company names") == ("ORGANIZATION",)
    with pytest.raises(ValueError):
        ent.criteria_labels("anything that looks odd")


def test_model_finds_held_out_spans(spark):
    pages, marks = [], []
    for doc in range(80):
        page, spans = _page(doc)
        pages.append(page)
        marks.extend(spans)
    page_df = spark.createDataFrame(pages, "file_id long, page_index int, text string")
    mark_df = spark.createDataFrame(marks, "file_id long, page_index int, start int, end int, label string")
    keys = ["file_id", "page_index"]
    train_pages = page_df.filter(F.col("file_id") < 60)
    fitted = ent.fit_entities(ent.labelled_tokens(ent.page_tokens(train_pages, keys), mark_df, keys))
    held = page_df.filter(F.col("file_id") >= 60).unionByName(spark.createDataFrame([(99, 0, " ")], page_df.schema))
    found = {(r["file_id"], r["start"], r["end"], r["label"]) for r in ent.detect(fitted, held, keys, "names and emails").collect()}
    want = {(d, s, e, lab) for d, _, s, e, lab in marks if d >= 60}
    assert len(found & want) >= 0.9 * len(want)
    assert len(found - want) <= 0.1 * len(want)
    only_mail = ent.detect(fitted, held, keys, "email addresses").select("label").distinct().collect()
    assert [r["label"] for r in only_mail] == ["EMAIL"]


def test_tokens_meet_their_neighbours_without_a_shuffle(spark):
    pages = spark.createDataFrame([(1, 0, "Call Alma  at 10"), (2, 0, "")], "file_id long, page_index int, text string")
    tokens = ent.page_tokens(pages, ["file_id", "page_index"])
    assert "Exchange" not in tokens._jdf.queryExecution().executedPlan().toString()
    rows = tokens.orderBy("start").collect()
    assert [(r["start"], r["end"], r["token"]) for r in rows] == [(0, 4, "Call"), (5, 9, "Alma"), (11, 13, "at"), (14, 16, "10")]
    assert rows[0]["_feats"] == ["w=call", "s=Xxxx", "p=<start>", "n=alma", "ps=<start>", "ns=Xxxx"]
    assert rows[3]["_feats"] == ["w=10", "s=dd", "p=at", "n=<end>", "ps=xx", "ns=<end>"]
