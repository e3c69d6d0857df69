"""Training-data operators against plain versions, on small rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import host_quality, main_text, near_dedup, packing, prefix_bpe, repeated_text, shuffled_shards, token_records, toxicity, vector_dedup
from quire.llm.textarrays import column_bytes
from quire.llm.tokens import PieceEncoder, library_encoder

DOCS = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: near copies, exact copies, shared passages, and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abdeéostür") for _ in range(draw.randint(2, 7)))
    base = [[word() for _ in range(200)] for _ in range(6)]
    rows = []
    for words in base:
        for copy in range(4):
            changed = list(words)
            for _ in range(copy * 2):
                changed[draw.randrange(200)] = word()
            rows.append(" ".join(changed))
    shared = " ".join(word() for _ in range(120))
    rows += [f"{word()} {shared} {word()}", f"{shared}", rows[0], "ab " * 400, None, "", " \n\t", "one", "one two", "ONE two", "x" * 3000]
    return [(i, text, "a" if i % 3 else None, "clash") for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3).cache()


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_even_and_invertible(spark, documents):
    rows = shuffled_shards.shard_documents(documents, 4).collect()
    n = len(rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (n // 4, n // 4 + 1)
    numbers = np.arange(1000)
    at = shuffled_shards.positions(numbers, 1000, 3)
    assert sorted(at) == list(numbers)
    assert (shuffled_shards.row_at(at % 7, at // 7, 1000, 7, 3) == numbers).all()
    assert shuffled_shards.shard_documents(documents.limit(0)).count() == 0


def test_pieces_encode_like_whole_texts(texts):
    from tokenizers import Tokenizer

    odd = [t or "" for _, t, *_ in texts] + ["a\n\nb", "it's <|endoftext|>", "é　à x́ ≮", "語, 12.5\r\n b", "🎉!! \x1c z"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole = Tokenizer.from_file(vocabulary(name))
        whole.encode_special_tokens = True
        ids, at = library_encoder(vocabulary(name)).texts(*column_bytes(pa.array(odd)))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in odd]


def test_token_records_round_trip(spark, documents, texts):
    rows = token_records.tokenized_documents(spark, documents, vocabulary("byte_bpe_50k.json")).orderBy("doc_id").collect()
    encoder, start = library_encoder(vocabulary("byte_bpe_50k.json")), 0
    for row, (doc, text, *_) in zip(rows, texts):
        ids = [*encoder.texts(*column_bytes(pa.array([text], pa.string())))[0], 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    damaged = bytearray(token_records.frame(b"abcd"))
    damaged[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(damaged))


def test_repeated_words_and_lines(spark):
    rows = [(1, "a b c d a b c e"), (2, "x x x x"), (3, "l 1\nl 1\n\n \nl 1"), (4, None), (5, "#a $b"), (6, "a b c a b c a b")]
    counts = spark.createDataFrame(rows, "id int, text string").select("id", host_quality.text_counts(F.col("text")).alias("c")).select("id", "c.*")
    got = {r["id"]: tuple(r)[1:] for r in counts.collect()}
    assert got[1] == (8, 8, 0, 0, 6) and got[2] == (4, 4, 0, 0, 4) and got[3] == (6, 6, 0, 2, 6)
    assert got[4] == (0, 0, 0, 0, 0) and got[5] == (2, 4, 2, 0, 0) and got[6][4] == 8


def test_only_a_host_that_keeps_failing_is_rejected(spark):
    rows = [("bad", True)] * 60 + [("good", False)] * 60 + [("other", False)] * 60 + [("new", True)] + [(None, True)]
    verdicts = host_quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed")
    assert {r["host"]: r["host_rejected"] for r in verdicts.collect()}["bad"] is True
    assert verdicts.where("host_rejected").count() <= 2 and verdicts.count() == 4


def test_packing_fills_sequences(spark):
    draw = random.Random(1)
    lengths = [draw.choice((100, 17, 3, 50, 61)) for _ in range(500)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    rows = packing.pack(pieces, ["id"], 100).collect()
    assert sorted(r["id"] for r in rows) == list(range(500))
    held: dict[int, list] = {}
    for r in rows:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for content in held.values():
        end = 0
        for offset, length in sorted(content):
            assert offset == end
            end += length
        assert end <= 100
    assert packing.pack(pieces.limit(0), ["id"], 100).count() == 0


def test_pipeline_returns_the_ids_of_its_sequences(spark, documents, texts):
    # One document twice: its rows share all that tells pieces apart.
    rows = corpus_pipeline.pack(spark, documents.unionByName(documents.where("doc_id = 0")), "").collect()
    encoder, held = library_encoder(vocabulary("word_bpe_49k.json")), {}
    for r in rows:
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        held.setdefault(r["doc_id"], []).append((r["piece"], r["ids"]))
    for doc, text, *_ in texts:
        whole = encoder.texts(*column_bytes(pa.array([text], pa.string())))[0].tolist()
        ids = [i for _, piece in sorted(held[doc]) for i in piece]
        assert len(ids) == (len(whole) + 1) * (1 + (doc == 0)) and ids[: len(whole)] == whole


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = {}
    for doc, text, *_ in texts:
        raw = (text or "").encode().lower().split() if text and text.isascii() else [w for w in (text or "").encode().split()]
        sets[doc] = {tuple(raw[i : i + 3]) for i in range(len(raw) - 2)} or ({tuple(raw)} if raw else set())
    root = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                union = len(sets[a] | sets[b])
                if union and 100 * len(sets[a] & sets[b]) >= 85 * union and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    for block in (near_dedup.BLOCK_SHINGLES, 300):
        rows = near_dedup.linked_documents(documents, 3, 85, block).collect()
        assert {r["doc_id"]: r["component_id"] for r in rows} == root
        assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in rows)


def test_large_families_meet_two_blocks_at_a_time(spark):
    # One family in which few sets are tied: 90 sets of 100 shingles, in blocks of about 1,000.
    rows = [(i, 0, i % 9 == 0, bytes(800)) for i in range(90)]
    shingles = spark.createDataFrame(rows, "doc_id long, family long, tied boolean, shingles binary").repartition(3)
    groups: dict[tuple, dict[int, int]] = {}
    for r in near_dedup.block_pairs(shingles, 1000).collect():
        groups.setdefault((r["low"], r["high"]), {})[r["doc_id"]] = r["block"]
    assert all(set(group.values()) <= set(pair) and len(group) < 45 for pair, group in groups.items())
    met = {(a, b) for (low, high), group in groups.items() for a in group for b in group if low == high or group[a] != group[b]}
    assert all((a, b) in met for a in range(90) for b in range(90) if a % 9 or b % 9)


def test_links_across_two_blocks():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 60, (4, 60), np.uint64)
    sets = [np.unique(np.append(base[i % 4][: 60 - i % 3], np.uint64(i))) for i in range(24)]
    root = near_dedup.links_in_family(sets, 85, 10)
    assert root.tolist() == [i % 4 for i in range(24)]
    alone = near_dedup.links_in_family([sets[0], sets[4], sets[1]], 85, 2)
    assert alone.tolist() == [0, 1, 2]


@pytest.mark.parametrize("length", [400, 100])
def test_repeats_match_every_window(documents, texts, length):
    seen: dict[bytes, int] = {}
    for _, text, *_ in texts:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            seen[raw[i : i + length]] = seen.get(raw[i : i + length], 0) + 1
    rows = {r["doc_id"]: r for r in repeated_text.repeat_report(documents, length).collect()}
    for doc, text, *_ in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        assert (rows[doc]["n_bytes"], rows[doc]["n_removed"]) == (len(raw), int(gone.sum()))
        assert rows[doc]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_hashing_many_texts_takes_little_memory():
    texts = [random.Random(i).randbytes(1000).hex() for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2000)), "text": texts})
    tracemalloc.start()
    try:
        phrases = sum(found.num_rows for found in repeated_text._parsed(400)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert phrases > 2000
    assert most < 32 << 20


def test_too_short_repeats_are_refused(documents):
    with pytest.raises(ValueError):
        repeated_text.repeated_spans(documents, 15)


def test_prefix_encoding_matches_merging(spark, documents, texts):
    import base64

    import tiktoken

    ranks = prefix_bpe.read_ranks(spark, vocabulary("byte_bpe_multi_50k.tiktoken"))
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    whole = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    rows = {r["doc_id"]: r for r in prefix_bpe.encoded_documents(documents, ranks).collect()}
    for doc, text, *_ in texts:
        ids = np.array(whole.encode_ordinary(text or ""), "<u4")
        assert rows[doc]["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert rows[doc]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    encoder = prefix_bpe.PrefixEncoder(table)
    assert encoder.extend(b"understanding", encoder.extend(b"under", [])) == encoder.extend(b"understanding", [])


def test_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(2)
    centres = random_.standard_normal((5, 16))
    vectors = [(centres[i % 5] + random_.standard_normal(16) * 0.02).tolist() for i in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(60, vectors[0], 0), (61, None, 0), (62, [0.0] * 16, 0), (63, [float("nan")] * 16, 0), (64, vectors[0], None)]
    got = {r["vec_id"]: r for r in vector_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows[:61]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([x for *_, x in rows[:61]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    assert [got[i]["n_links"] for i in range(61)] == (near.sum(1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(61, 65))


def test_main_text_of_a_broken_page():
    page = (
        "<html><head><title>no</title></head><body><nav><a href=x>menu</a></nav><div class='ad'>buy</div><article><h1>Title</h1>"
        "<p>First &amp; <b>bold</b>\n line.<p>Sec&eacute;nd.<script>if (a</p>b) {}</script></p><div id=comments><p>I agree</p></div></article>"
        "<form>mail</form><footer>&copy; us</footer>"
    )
    assert main_text.main_text(page) == "Title\nFirst & bold line.\nSecénd."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p><") .strip("<") == ""


def test_main_text_keeps_all_sections_of_an_article():
    title, long, short = "A title of thirty characters..", ["long " * 80] * 5, ["short " * 10] * 4
    sections = "".join(f"<div>{''.join(f'<p>{p}</p>' for p in part)}</div>" for part in (long, short))
    lines = [title, *(p.strip() for p in long + short)]
    article = f"<article><h1>{title}</h1>{sections}</article>"
    for page in (article, f"<main><div><h1>{title}</h1></div><article>{sections}</article></main>"):
        assert main_text.main_text(f"<body><nav>menu</nav><div>{page}</div><p>thin</p></body>").split("\n") == lines


def test_toxicity_learns_marked_words(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    # Made-up insults and texts for the test.
    bad = ["zorgle", "blimfark", "snorvex"]
    rows, labels = [], []
    for i in range(600):
        text = [draw.choice(words) for _ in range(60)]
        if i % 4 == 0:
            text[draw.randrange(60)] = draw.choice(bad)
            text[draw.randrange(60)] = draw.choice(bad)
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    docs, marked = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    out = toxicity.toxicity_scores(docs, marked).join(marked, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in out]) >= 0.95
    empty = toxicity.toxicity_scores(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), marked)
    assert {r["predicted"] for r in empty.collect()} == {0}


def test_cut_texts_hold_whole_characters(spark):
    # Made-up text. The first byte of "ü" also ends a repeated string, so the rest of it goes too.
    odd, even = "é" * 300, "aé" * 250
    rows = [(1, f"x{odd}y", 0, "k"), (2, f"{odd}ü", 0, "k"), (3, f"ê{even}", 0, None), (4, f"è{even}ß", 0, "k"), (5, "�kept", 0, "k"), (6, None, 0, "k")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    out = {r["doc_id"]: r for r in repeated_text.drop_repeats(documents).collect()}
    assert [out[i]["text"] for i in range(1, 7)] == ["xy", "", "ê", "èß", "�kept", ""]
    assert all(out[i]["n_chars"] == len(out[i]["text"]) and out[i]["spans"] == rows[i - 1][3] for i in out)


def test_pipeline_cuts_repeated_passages_of_just_over_fifty_words(spark):
    # Made-up words, four letters each on average.
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abdeiklmnorst") for _ in range(draw.randint(2, 6)))
    shared = " ".join(word() for _ in range(51))
    own = [" ".join(word() for _ in range(80)) for _ in range(6)]
    rows = [(i, f"{own[2 * i]}\n{shared}\n{own[2 * i + 1]}", 0) for i in range(3)]
    out = corpus_pipeline.repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()
    assert len(shared) < 300 and {r["doc_id"]: r["text"] for r in out} == {i: own[2 * i] + own[2 * i + 1] for i in range(3)}


def test_filters_take_empty_tables(spark, documents):
    empty = documents.limit(0)
    assert host_quality.keep_good_documents(empty).count() == 0
    assert near_dedup.keep_one_of_each(empty).count() == 0
    assert repeated_text.drop_repeats(empty).count() == 0
    assert packing.packed_documents(empty, vocabulary("word_bpe_49k.json")).count() == 0


def test_encoder_with_little_memory_encodes_alike(texts):
    usual = library_encoder(vocabulary("word_bpe_49k.json"))
    small = PieceEncoder(usual.encode, 49_408, remembered=20_000)
    for _, text, *_ in texts * 3:
        column = column_bytes(pa.array([text], pa.string()))
        assert small.texts(*column)[0].tolist() == usual.texts(*column)[0].tolist()
        assert len(small.known) < 1_000


def test_toxicity_does_not_depend_on_the_order_of_rows(spark):
    """Made-up texts: words of one kind stand for toxic ones."""
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice("red blue green grey".split()) + ("x" if i % 5 == 0 and draw.random() < 0.5 else "") for _ in range(12))) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int")
    once = toxicity.toxicity_scores(documents.repartition(2), labels)
    again = toxicity.toxicity_scores(documents.orderBy("text").repartition(5), labels.repartition(3))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))
