"""Extraction from page text: words with boxes, key-value pairs, pipe tables,
heading chunks, and page text rebuilt from OCR word boxes.

Everything that depends on one page (or one file) is computed with array
functions inside that row, so pages from different executors never have to
meet; only folds across a document's pages (maps, OCR lines) group by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import explode_rows
from ..functions.text import normalise_newlines, word_count
from .redaction import let, match_spans

CHAR_WIDTH = 6.0
LINE_HEIGHT = 12.0
_TRIM = r"^\s+|\s+$"


def strip(text: Column) -> Column:
    """Trim all white space (not just spaces) at both ends."""
    return F.regexp_replace(text, _TRIM, "")


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


# ---------------------------------------------------------------- words


def page_words(text: Column) -> Column:
    """Array of struct(line, word_index, start, end, text, x, y, width, height) for a page."""
    lines = lines_of(text)
    starts = F.aggregate(
        lines,
        F.struct(F.lit(0).alias("pos"), F.array().cast("array<int>").alias("at")),
        lambda acc, l: F.struct(
            (acc["pos"] + F.length(l) + 1).alias("pos"), F.array_append(acc["at"], acc["pos"]).alias("at")
        ),
    )["at"]
    numbered = F.arrays_zip(lines.alias("line"), starts.alias("offset"))

    def line_words(entry, li):
        line, line_start = entry["line"], entry["offset"]
        return F.transform(
            match_spans(line, r"\S+"),
            lambda m, wi: F.struct(
                li.alias("line"),
                wi.alias("word_index"),
                (line_start + m["start"]).alias("start"),
                (line_start + m["end"]).alias("end"),
                line.substr(m["start"] + 1, m["end"] - m["start"]).alias("text"),
                (m["start"] * CHAR_WIDTH).cast("double").alias("x"),
                (li * LINE_HEIGHT).cast("double").alias("y"),
                ((m["end"] - m["start"]) * CHAR_WIDTH).cast("double").alias("width"),
                F.lit(LINE_HEIGHT).alias("height"),
            ),
        )

    return F.flatten(F.transform(numbered, line_words))


def structured_text(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per word with offsets and a box on the 6 by 12 point character grid."""
    exploded = explode_rows(pages, keys, page_words(F.col("text")), "w")
    return exploded.select(
        *keys,
        *[F.col(f"w.{c}").alias(c) for c in ("line", "word_index", "start", "end", "text", "x", "y", "width", "height")],
        F.lit(None).cast("double").alias("confidence"),
    )


# ---------------------------------------------------------- key values

PAIR_LINE = r"^(\p{L}[\p{L}\p{N} ]*):(?!//)\s*(\S.*)$"
MAX_KEY_WORDS = 5


def page_pairs(text: Column) -> Column:
    """Array of struct(line, key, value) for the 'Key: value' lines of a page."""
    lines = lines_of(text)
    parsed = F.transform(
        lines,
        lambda l, i: F.struct(
            i.alias("line"),
            strip(F.regexp_extract(strip(l), PAIR_LINE, 1)).alias("key"),
            strip(F.regexp_extract(strip(l), PAIR_LINE, 2)).alias("value"),
            strip(l).rlike(PAIR_LINE).alias("ok"),
        ),
    )
    kept = F.filter(
        parsed,
        lambda p: p["ok"] & (F.size(F.split(p["key"], " +")) <= MAX_KEY_WORDS) & (p["value"] != ""),
    )
    return F.transform(kept, lambda p: F.struct(p["line"].alias("line"), p["key"].alias("key"), p["value"].alias("value")))


def key_values(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per pair: keys, page line, key, value (repeated keys repeat)."""
    exploded = explode_rows(pages, keys, page_pairs(F.col("text")), "p")
    return exploded.select(*keys, "p.line", "p.key", "p.value")


def key_value_map(pairs: DataFrame, doc_key: str = "file_id", fields: tuple[str, ...] = ("Invoice Number", "Total Due")) -> DataFrame:
    """Fold a document's pairs into one map; the last pair of a key in (page, line) order wins."""
    last = pairs.groupBy(doc_key, "key").agg(F.max_by("value", F.struct("page_index", "line")).alias("value"))
    folded = last.groupBy(doc_key).agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("fields"))
    out = folded
    for name in fields:
        out = out.withColumn(name.lower().replace(" ", "_"), F.try_element_at("fields", F.lit(name)))
    return out


AMOUNT = r"^\d+(\.\d{1,2})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def invoice_fields(maps: DataFrame, doc_key: str = "file_id") -> DataFrame:
    """Typed invoice fields of every map holding 'Invoice Number'."""
    def get(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    raw_total = F.regexp_replace(get("Total Due"), ",", "")
    raw_date = get("Invoice Date")
    return maps.filter(get("Invoice Number").isNotNull()).select(
        doc_key,
        get("Invoice Number").alias("invoice_number"),
        get("Customer").alias("customer"),
        F.when(raw_date.rlike(ISO_DATE), F.try_to_timestamp(raw_date, F.lit("yyyy-MM-dd")).cast("date")).alias(
            "invoice_date"
        ),
        F.when(raw_total.rlike(AMOUNT), raw_total.try_cast("decimal(18,2)")).alias("total_due"),
        get("Currency").alias("currency"),
    )


# ---------------------------------------------------------------- tables

TABLE_LINE = r"^\|.*\|$"
SEPARATOR_LINE = r"^[|\-: ]+$"
ROW = T.StructType(
    [
        T.StructField("table_index", T.IntegerType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def page_table_rows(text: Column) -> Column:
    """Array of struct(table_index, row, cells) over runs of pipe-delimited lines."""
    trimmed = F.transform(lines_of(text), lambda l: strip(l))
    init = F.struct(
        F.lit(False).alias("prev"),
        F.lit(-1).alias("table"),
        F.lit(0).alias("row"),
        F.array().cast(T.ArrayType(ROW)).alias("out"),
    )

    def step(st, line):
        is_table = line.rlike(TABLE_LINE)
        is_sep = line.rlike(SEPARATOR_LINE)
        table = F.when(is_table & ~st["prev"], st["table"] + 1).otherwise(st["table"])
        row = F.when(is_table & ~st["prev"], F.lit(0)).otherwise(st["row"])
        inner = F.regexp_replace(line, r"^\||\|$", "")
        cells = F.transform(F.split(inner, r"\|", -1), lambda c: strip(c))
        take = is_table & ~is_sep
        out = F.when(
            take,
            F.array_append(st["out"], F.struct(table.cast("int").alias("table_index"), row.cast("int").alias("row"), cells.alias("cells"))),
        ).otherwise(st["out"])
        return F.struct(
            is_table.alias("prev"),
            table.alias("table"),
            F.when(take, row + 1).otherwise(row).alias("row"),
            out.alias("out"),
        )

    return F.aggregate(trimmed, init, step)["out"]


def table_cells(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per cell: keys, table_index, row, col, text."""
    rows = explode_rows(pages, keys, page_table_rows(F.col("text")), "r")
    return rows.select(
        *keys,
        "r.table_index",
        "r.row",
        F.posexplode("r.cells").alias("col", "text"),
    ).withColumn("col", F.col("col").cast("int"))


def csv_field(value: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def page_tables_csv(text: Column) -> Column:
    """Array of struct(table_index, rows, cols, csv) with every row padded to the widest one."""
    rows = page_table_rows(text)
    n_tables = F.aggregate(rows, F.lit(0), lambda acc, r: F.greatest(acc, r["table_index"] + 1))

    def table(t):
        mine = F.filter(rows, lambda r: r["table_index"] == t)
        width = F.aggregate(mine, F.lit(0), lambda acc, r: F.greatest(acc, F.size(r["cells"])))
        padded = F.transform(
            mine,
            lambda r: F.transform(
                F.sequence(F.lit(0), width - 1), lambda c: F.coalesce(F.get(r["cells"], c), F.lit(""))
            ),
        )
        csv = F.array_join(F.transform(padded, lambda cells: F.array_join(F.transform(cells, csv_field), ",")), "\n")
        return F.struct(t.alias("table_index"), F.size(mine).alias("rows"), width.alias("cols"), csv.alias("csv"))

    return F.when(n_tables > 0, F.transform(F.sequence(F.lit(0), n_tables - 1), table)).otherwise(
        F.array().cast("array<struct<table_index:int,rows:int,cols:int,csv:string>>")
    )


def export_tables(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per table: keys, table_index, rows, cols, quoted CSV text."""
    out = explode_rows(pages, keys, page_tables_csv(F.col("text")), "t")
    return out.select(*keys, "t.table_index", "t.rows", "t.cols", "t.csv")


# ---------------------------------------------------------------- search


def search_text(pages: DataFrame, term: str, keys: list[str]) -> DataFrame:
    """Pages containing ``term`` (case-sensitive substring) with occurrences and word counts."""
    if not term:
        raise ValueError("the search term must not be empty")
    pattern = "".join(ch if ch.isalnum() else "\\x{%x}" % ord(ch) for ch in term)
    hits = pages.filter(F.col("text").contains(term))
    return hits.select(
        *keys,
        F.regexp_count("text", F.lit(pattern)).cast("int").alias("occurrences"),
        word_count(F.col("text")).alias("words"),
    )


# ---------------------------------------------------------------- chunks

HEADING = r"^(#{1,6}) (.*)$"
CHUNK = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("heading", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


def heading_chunks(lines: Column) -> Column:
    """Array of struct(chunk_index, level, heading, path, text, chars) for Markdown lines.

    Each heading line (1 to 6 '#' then a space) starts a chunk that runs to
    the next heading; lines before the first heading form chunk 0 with level
    0 and an empty path. A path joins the texts of the heading and of its
    open ancestors (lower levels) with ' > '.
    """
    return let(lines, lambda own: let(_chunk_heads(own), lambda chunks: _chunk_texts(own, chunks)))


def _chunk_heads(lines: Column) -> Column:
    """Where each chunk starts, with its level, heading and path."""
    marked = F.transform(
        lines,
        lambda l, i: F.struct(
            i.alias("i"),
            F.length(F.regexp_extract(l, HEADING, 1)).alias("level"),
            strip(F.regexp_extract(l, HEADING, 2)).alias("text"),
        ),
    )
    heads = F.filter(marked, lambda h: h["level"] > 0)
    stack_type = T.ArrayType(T.StructType([T.StructField("level", T.IntegerType()), T.StructField("text", T.StringType())]))

    def step(st, h):
        stack = F.array_append(
            F.filter(st["stack"], lambda s: s["level"] < h["level"]),
            F.struct(h["level"].alias("level"), h["text"].alias("text")),
        )
        entry = F.struct(
            h["i"].cast("int").alias("start"),
            h["level"].cast("int").alias("level"),
            h["text"].alias("heading"),
            F.array_join(F.transform(stack, lambda s: s["text"]), " > ").alias("path"),
        )
        return F.struct(stack.alias("stack"), F.array_append(st["chunks"], entry).alias("chunks"))

    folded = F.aggregate(
        heads,
        F.struct(F.array().cast(stack_type).alias("stack"), F.array().cast(T.ArrayType(CHUNK)).alias("chunks")),
        step,
    )["chunks"]
    first_head = F.coalesce(F.try_element_at(heads, F.lit(1))["i"], F.size(lines))
    lead = F.when(
        first_head > 0,
        F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("level"), F.lit("").alias("heading"), F.lit("").alias("path"))),
    ).otherwise(F.array().cast(T.ArrayType(CHUNK)))
    return F.concat(lead, folded)


def _chunk_texts(lines: Column, chunks: Column) -> Column:
    n = F.size(chunks)

    def body(c, j):
        end = F.when(j + 1 < n, F.try_element_at(chunks, j + 2)["start"]).otherwise(F.size(lines))
        text = F.array_join(F.slice(lines, c["start"] + 1, end - c["start"]), "\n")
        return F.struct(
            j.alias("chunk_index"),
            c["level"].alias("level"),
            c["heading"].alias("heading"),
            c["path"].alias("path"),
            text.alias("text"),
            F.length(text).alias("chars"),
        )

    return F.transform(chunks, body)


def chunk_markdown(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per heading chunk of each Markdown text."""
    lines = lines_of(normalise_newlines(F.col(text_col)))
    out = explode_rows(docs, keys, heading_chunks(lines), "c")
    return out.select(*keys, *[F.col(f"c.{f}").alias(f) for f in ("chunk_index", "level", "heading", "path", "text", "chars")])


MARKDOWN_PREFIX = {"title": "# ", "h1": "# ", "h2": "## ", "h3": "### ", "h4": "#### ", "h5": "#### ", "h6": "#### ", "li": "- "}


def blocks_to_markdown(blocks: Column) -> Column:
    """Markdown lines from HTML blocks: headings become '#' lines, list items '- ' lines."""
    prefix = F.create_map(*[x for k, v in MARKDOWN_PREFIX.items() for x in (F.lit(k), F.lit(v))])
    return F.transform(
        blocks, lambda b: F.concat(F.coalesce(F.try_element_at(prefix, F.coalesce(b["tag"], F.lit(""))), F.lit("")), b["text"])
    )


# ---------------------------------------------------------------- OCR

OCR_LINE_HEIGHT = 14.0
PREFERRED_RUNS = ("run-b", "run-a")


def chosen_words(words: DataFrame, boxes: list[str] | None = None) -> DataFrame:
    """file_id, page_index and ``_c``, each page's words in reading order: by floor(y / 14), then x, then text.

    Where several engine runs cover a page the preferred run (run-b before
    run-a) is used alone. Empty or white-space words are dropped. ``boxes``
    names further columns to keep with each word.
    """
    rank = F.array_position(F.array(*[F.lit(r) for r in PREFERRED_RUNS]), F.col("engine_run"))
    rank = F.when(rank > 0, rank).otherwise(F.lit(len(PREFERRED_RUNS) + 1)).alias("rank")
    cleaned = words.withColumn("word", F.regexp_replace("word", r"(?U)^\s+|\s+$", "")).filter(F.col("word") != "")
    line = lambda y: F.floor(y / OCR_LINE_HEIGHT).cast("long").alias("line")
    kept = ["x", "word", "confidence", *[c for c in boxes or [] if c != "x"]]
    if "y" in kept:
        # A line follows from y, so only y is shuffled. What differs from word to word stands together, as the rest then compresses better.
        entry = F.struct("x", "y", "confidence", rank, *[c for c in kept if c not in ("x", "y", "confidence", "word")], "word")
    else:
        entry = F.struct(rank, line(F.col("y")), *kept)
    grouped = cleaned.groupBy("file_id", "page_index").agg(F.collect_list(entry).alias("w"))
    best = F.array_min(F.transform("w", lambda e: e["rank"]))
    chosen = F.filter("w", lambda e: e["rank"] == best)
    if "y" in kept:
        chosen = F.transform(chosen, lambda e: F.struct(e["rank"].alias("rank"), line(e["y"]), *[e[c].alias(c) for c in kept]))
    return grouped.select("file_id", "page_index", F.array_sort(chosen).alias("_c"))


def words_text(chosen: Column) -> Column:
    """The text of a page's words: a space between the words of a line, a line feed between lines."""
    lines = F.array_sort(F.array_distinct(F.transform(chosen, lambda e: e["line"])))
    return F.array_join(
        F.transform(lines, lambda ln: F.array_join(F.transform(F.filter(chosen, lambda e: e["line"] == ln), lambda e: e["word"]), " ")),
        "\n",
    )


def ocr_page_text(words: DataFrame) -> DataFrame:
    """Page text rebuilt from word boxes, with its number of words and their mean confidence."""
    chosen = F.col("_c")
    confs = F.filter(F.transform(chosen, lambda e: e["confidence"]), lambda c: c.isNotNull())
    mean = F.when(F.size(confs) > 0, F.aggregate(confs, F.lit(0.0), lambda a, c: a + c) / F.size(confs))
    return chosen_words(words).select(
        "file_id",
        "page_index",
        words_text(chosen).alias("text"),
        F.size(chosen).cast("int").alias("words"),
        mean.alias("mean_confidence"),
    )


def assemble_ocr_lines(words: DataFrame, languages: tuple[str, ...] | None = None) -> DataFrame:
    """Group word boxes into lines and paragraphs in reading order.

    Per page (preferred engine run only), words sorted by top edge start a
    new line when their top is more than half a word height below the
    line's first word; a paragraph starts when the gap to the previous line
    exceeds one line height. Returns one row per line: file_id, page_index,
    line_index, paragraph_index, text (words by x), and the line's box.
    """
    rank = F.array_position(F.array(*[F.lit(r) for r in PREFERRED_RUNS]), F.col("engine_run"))
    cleaned = words.withColumn("word", F.regexp_replace("word", r"(?U)^\s+|\s+$", "")).filter(F.col("word") != "")
    if languages:
        cleaned = cleaned.filter(F.col("lang").isin(*languages))
    page = Window.partitionBy("file_id", "page_index")
    cleaned = cleaned.withColumn("_rank", F.when(rank > 0, rank).otherwise(F.lit(len(PREFERRED_RUNS) + 1)))
    chosen = cleaned.withColumn("_best", F.min("_rank").over(page)).filter(F.col("_rank") == F.col("_best"))
    by_top = page.orderBy("y", "x", "word")
    staged = chosen.withColumn("_prev_y", F.lag("y").over(by_top)).withColumn("_prev_h", F.lag("height").over(by_top))
    new_line = F.col("_prev_y").isNull() | (F.col("y") - F.col("_prev_y") > 0.5 * F.greatest(F.col("_prev_h"), F.col("height")))
    staged = staged.withColumn("line_index", (F.sum(new_line.cast("int")).over(by_top.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("int"))
    lines = staged.groupBy("file_id", "page_index", "line_index").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("x", "word"))), lambda w: w["word"]), " ").alias("text"),
        F.min("x").alias("x"),
        F.min("y").alias("y"),
        F.max(F.col("x") + F.col("width")).alias("_right"),
        F.max(F.col("y") + F.col("height")).alias("_bottom"),
        F.avg("height").alias("_h"),
    )
    ordered = Window.partitionBy("file_id", "page_index").orderBy("line_index")
    lines = lines.withColumn("_prev_bottom", F.lag("_bottom").over(ordered))
    new_para = F.col("_prev_bottom").isNull() | (F.col("y") - F.col("_prev_bottom") > F.col("_h"))
    lines = lines.withColumn(
        "paragraph_index", (F.sum(new_para.cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("int")
    )
    return lines.select(
        "file_id",
        "page_index",
        "line_index",
        "paragraph_index",
        "text",
        "x",
        "y",
        (F.col("_right") - F.col("x")).alias("width"),
        (F.col("_bottom") - F.col("y")).alias("height"),
    )


def ocr_pages(lines: DataFrame) -> DataFrame:
    """Page text from OCR lines: lines joined by LF, paragraphs separated by a blank line."""
    entry = F.struct("line_index", "paragraph_index", "text")
    grouped = lines.groupBy("file_id", "page_index").agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    text = F.aggregate(
        "_l",
        F.struct(F.lit(-1).alias("p"), F.lit("").alias("t")),
        lambda acc, l: F.struct(
            l["paragraph_index"].alias("p"),
            F.when(acc["p"] < 0, l["text"])
            .when(acc["p"] != l["paragraph_index"], F.concat(acc["t"], F.lit("\n\n"), l["text"]))
            .otherwise(F.concat(acc["t"], F.lit("\n"), l["text"]))
            .alias("t"),
        ),
    )["t"]
    return grouped.select(
        "file_id",
        "page_index",
        text.alias("text"),
        F.size("_l").cast("int").alias("n_lines"),
        (F.array_max(F.transform("_l", lambda l: l["paragraph_index"])) + 1).cast("int").alias("n_paragraphs"),
    )
