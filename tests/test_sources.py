"""Decoding files: pagination, HTML, content JSON, manifest audit, ingest."""

from __future__ import annotations

import hashlib

from quire.sources.content_json import read_content_json
from quire.sources.files import validate_file_manifest
from quire.sources.html_pages import html_to_pages
from quire.sources.ingest import ingest_pages
from quire.sources.text_pages import paginate_text

SCHEMA = "file_id long, path string, filename string, content_type string, content binary, declared_sha256 string, declared_length long, tenant_id string"


def files(spark, rows):
    full = [
        (r[0], r[1], r[2], r[3], None if r[4] is None else bytearray(r[4]), r[5] if len(r) > 5 else None, r[6] if len(r) > 6 else None, "t1")
        for r in rows
    ]
    return spark.createDataFrame(full, SCHEMA)


def model_pages(text: str, per_page: int = 5) -> list[str]:
    pages = []
    for section in text.replace("\r\n", "\n").split("\x0c"):
        lines = section.split("\n")
        for i in range(0, max(len(lines), 1), per_page):
            pages.append("\n".join(lines[i : i + per_page]))
    return pages


def test_paginate_matches_model(spark):
    texts = {
        1: "a\nb\nc\nd\ne\nf",
        2: " ",
        3: "one\r\ntwo\x0cthree\n\n\nfour\nfive\nsix",
        4: "\x0c\x0c",
        5: "trailing\n",
    }
    df = files(spark, [(k, f"/x/{k}.txt", None, "text/plain; charset=utf-8", v.encode()) for k, v in texts.items()])
    got = {}
    for r in paginate_text(df).collect():
        got.setdefault(r["file_id"], {})[r["page_index"]] = (r["text"], r["page_count"])
    for k, v in texts.items():
        expected = model_pages(v)
        assert [got[k][i][0] for i in range(len(expected))] == expected
        assert {c for _, c in got[k].values()} == {len(expected)}


def test_paginate_skips_empty_and_invalid_bytes(spark):
    df = files(spark, [(1, "/a.txt", None, "text/plain", b""), (2, "/b.txt", None, "text/plain", b"\xff\xfe"), (3, "/c.md", None, None, b"# hi")])
    assert [r["file_id"] for r in paginate_text(df).collect()] == [3]


def test_html_tolerates_broken_markup(spark):
    html = (
        "<html><head><title>Hello &amp; co</title><style>p{x:1}</style>"
        "<script>var s='</p><h1>not</h1>';</script></head><body>"
        "<nav><a href='/'>Home</a> &middot; <a>About</a></nav><!-- hidden -->"
        "<h1>Head</h2><p>First &quot;para<p>Second<ul><li>one<li>two</ul>"
        "<table><tr><td>1</td><td> 2 </td></tr></table>"
    )
    df = files(spark, [(1, "/p.html", None, "Text/HTML", html.encode())])
    rows = sorted(html_to_pages(df).collect(), key=lambda r: r["page_index"])
    lines = "\n".join(r["text"] for r in rows).split("\n")
    assert lines == ["Hello & co", "Home · About", "Head", 'First "para', "Second", "one", "two", "1", "2"]
    assert rows[0]["title"] == "Hello & co" and rows[0]["page_count"] == 2


def test_content_json_dialects(spark):
    doc = (
        '{"pages": [{"plainText": "a", "keyValuePairs": [{"key": "K", "value": {"text": "v"}}, {"key": {"text": "L"}, "value": {"text": "w"}}],'
        ' "tables": [{"cells": [{"rowIndex": 0, "colIndex": 1, "text": "x"}, {"rowIndex": 1, "columnIndex": 0, "text": "y"}]}]},'
        ' {"pageIndex": 4, "plainText": "b"}]}'
    )
    df = files(spark, [(1, "/c.json", None, "application/json", doc.encode()), (2, "/d.json", None, "application/json", b'{"pages": [')])
    out = read_content_json(df)
    pages = sorted((r["page_index"], r["n_pairs"], r["n_cells"]) for r in out["pages"].collect())
    assert pages == [(0, 2, 2), (4, 0, 0)]
    assert sorted((r["key"], r["value"]) for r in out["pairs"].collect()) == [("K", "v"), ("L", "w")]
    assert sorted((r["row"], r["col"]) for r in out["cells"].collect()) == [(0, 1), (1, 0)]


def test_manifest_audit(spark):
    body = b"%PDF-1.7 made-up bytes"
    digest = hashlib.sha256(body).hexdigest()
    df = files(
        spark,
        [
            (1, "https://host.example/a.pdf", None, "application/pdf", body, digest.upper(), len(body)),
            (2, "ftp://box/in box/b.txt", "named.txt", "text/plain", b"hi", "00" * 32, 3),
            (3, "/local/dir/", None, None, None, None, None),
            (4, "http:///nohost", None, None, b"", None, 0),
        ],
    )
    got = {r["file_id"]: r for r in validate_file_manifest(df).collect()}
    assert got[1]["is_remote"] and got[1]["is_pdf"] and got[1]["sha256_ok"] and got[1]["length_ok"] and got[1]["valid"]
    assert got[2]["is_remote"] and got[2]["sha256_ok"] is False and got[2]["length_ok"] is False and got[2]["name"] == "named.txt"
    assert got[3]["name"] == "document" and got[3]["has_content"] is False and got[3]["sha256_ok"] is None
    assert got[4]["is_remote"] is False and got[4]["valid"] is False


def test_ingest_errors_and_numbering(spark):
    df = files(
        spark,
        [
            (1, "/a.txt", None, "text/plain", b"x\ny"),
            (2, "/b.png", None, "image/png", b"\x89PNG"),
            (3, "/c.txt", None, "text/plain", None),
            (4, "/d.txt", None, "text/plain", b""),
            (5, "/e.txt", None, "text/plain", b"\xc3("),
            (6, "/f.json", None, "application/json", b'{"pages": [{"plainText": "p'),
            (7, "/g.json", None, "application/json", b'{"pages": [{"pageIndex": 1, "plainText": "second"}, {"pageIndex": 0, "plainText": "first"}]}'),
        ],
    )
    rows = ingest_pages(df).collect()
    errors = {r["file_id"]: r["error"] for r in rows if r["error"]}
    assert errors == {2: "unsupported", 3: "missing", 4: "empty", 5: "bad_encoding", 6: "bad_json"}
    good = sorted((r["file_id"], r["page_index"], r["text"]) for r in rows if not r["error"])
    assert good == [(1, 0, "x\ny"), (7, 0, "first"), (7, 1, "second")]


def test_corpus_decodes(spark, small):
    from quire.plans.corpus import ingest_source_files

    rows = ingest_source_files(spark, small).collect()
    good = [r for r in rows if r["error"] is None]
    assert good and all(0 <= r["page_index"] < r["page_count"] for r in good)


def test_read_binary_files_and_names(spark, tmp_path):
    from quire.sources.files import read_binary_files, read_files

    # Made up for the test: two small files and one skipped by its name.
    (tmp_path / "a.md").write_bytes(b"# Title\nbody")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "b.txt").write_bytes(b"plain")
    (tmp_path / "_hidden.txt").write_bytes(b"skipped")
    got = {r["name"]: (bytes(r["content"]), r["length"]) for r in read_binary_files(spark, str(tmp_path)).collect()}
    assert got == {"a.md": (b"# Title\nbody", 12), "b.txt": (b"plain", 5)}
    only_md = read_binary_files(spark, str(tmp_path), glob="*.md").collect()
    assert [r["name"] for r in only_md] == ["a.md"]
    table = spark.createDataFrame(
        [(1, "x/y/report.pdf", None, "application/pdf", b"%PDF-1"), (2, "", None, None, b"raw"), (3, "p/q.txt", "given.md", None, None)],
        "file_id long, path string, filename string, content_type string, content binary",
    )
    rows = {r["file_id"]: r for r in read_files(table).collect()}
    assert rows[1]["name"] == "report.pdf" and rows[1]["length"] == 6 and rows[1]["media_type"] == "application/pdf"
    assert rows[2]["name"] == "document" and rows[2]["media_type"] is None
    assert rows[3]["name"] == "given.md" and rows[3]["length"] is None and rows[3]["media_type"] == "text/plain"
