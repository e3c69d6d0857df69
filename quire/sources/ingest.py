"""Whole-corpus decoding: every file to pages, or to one quarantine row.

All built-in decoders run inside one projection over the file scan: each
file row yields an array of page texts chosen by media type, then one
``posexplode_outer`` emits the pages, or one error row for a rejected file.
The corpus is read once and never shuffled. Types without a built-in
decoder (PDF, images) can be handed to decoders supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import BUILTIN_TYPES, HTML_TYPE, JSON_TYPE, TEXT_TYPES, is_json_object, utf8_text
from ..functions.arrays import explode_rows
from .content_json import CONTENT
from .files import with_media_type
from .html_pages import html_blocks
from .text_pages import LINES_PER_PAGE, chunk_lines, text_to_pages, with_page_count

# A decoder takes file rows (file_id, tenant_id, media_type, content, ...) and
# returns page rows (file_id, page_index, text).
Decoder = Callable[[DataFrame], DataFrame]

ERRORS = ("missing", "empty", "unsupported", "bad_encoding", "bad_json")


def _json_page_texts(text: Column) -> Column:
    doc = F.from_json(text, CONTENT)
    valid = is_json_object(text) & doc["pages"].isNotNull() & (F.size(doc["pages"]) > 0)
    ordered = F.array_sort(
        F.transform(
            doc["pages"],
            lambda p, i: F.struct(
                F.coalesce(p["pageIndex"], i).alias("k"), i.alias("i"), F.coalesce(p["plainText"], F.lit("")).alias("t")
            ),
        )
    )
    return F.when(valid, F.transform(ordered, lambda p: p["t"]))


def _joined(pages: Column) -> Column:
    return F.transform(pages, lambda p: F.array_join(p, "\n"))


def classify_and_decode(files: DataFrame, per_page: int = LINES_PER_PAGE) -> DataFrame:
    """Adds media_type, ``page_texts`` (array of page texts) and ``error`` to each file row."""
    typed = with_media_type(files) if "media_type" not in files.columns else files
    text = utf8_text(F.col("content"))
    mt = F.col("media_type")
    page_texts = (
        F.when(mt.isin(*TEXT_TYPES), _joined(text_to_pages(text, per_page)))
        .when(mt == HTML_TYPE, _joined(chunk_lines(F.transform(html_blocks(text), lambda b: b["text"]), per_page)))
        .when(mt == JSON_TYPE, _json_page_texts(text))
    )
    n_bytes = F.octet_length("content")
    error = (
        F.when(F.col("content").isNull(), F.lit("missing"))
        .when(n_bytes == 0, F.lit("empty"))
        .when(~F.coalesce(mt.isin(*BUILTIN_TYPES), F.lit(False)), F.lit("unsupported"))
        .when(text.isNull(), F.lit("bad_encoding"))
        .when(F.col("page_texts").isNull(), F.lit("bad_json"))
    )
    return typed.withColumn("page_texts", F.when(F.col("content").isNotNull() & (n_bytes > 0), page_texts)).withColumn(
        "error", error
    )


def ingest_pages(files: DataFrame, per_page: int = LINES_PER_PAGE) -> DataFrame:
    """One row per page of every decodable file, plus one row per rejected file.

    Page count and error come out of the generator with each row, so filters
    on them (pages versus quarantine) are not pushed below it with the
    decoding copied into the filter.
    """
    decoded = classify_and_decode(files, per_page)
    no_text = F.lit(None).cast("string")
    pages = F.transform(
        "page_texts",
        lambda t: F.struct(t.alias("text"), F.size("page_texts").alias("page_count"), no_text.alias("error")),
    )
    rejected = F.array(F.struct(no_text.alias("text"), F.lit(None).cast("int").alias("page_count"), F.col("error").alias("error")))
    entries = F.when(F.col("error").isNull(), pages).otherwise(rejected)
    rows = explode_rows(decoded, ["file_id", "tenant_id"], entries, "_e", position="_pos")
    return rows.select(
        "file_id",
        "tenant_id",
        F.when(F.col("_e.error").isNull(), F.col("_pos")).cast("int").alias("page_index"),
        F.col("_e.page_count").cast("int").alias("page_count"),
        F.col("_e.text").alias("text"),
        F.col("_e.error").alias("error"),
    )


def decode_documents(
    files: DataFrame,
    decoders: Mapping[str, Decoder] | None = None,
    per_page: int = LINES_PER_PAGE,
) -> dict[str, DataFrame]:
    """Route files by media type; built-in types decode here, others go to ``decoders``.

    Returns ``pages`` (decoded pages, including those of user decoders),
    ``rejects`` (file_id, media_type, reason) and ``summary`` (per media type:
    files, decoded, pages, rejected, needs_decoder).
    """
    decoders = dict(decoders or {})
    decoded = classify_and_decode(files, per_page)
    has_bytes = F.col("content").isNotNull() & (F.octet_length("content") > 0)
    needs_decoder = has_bytes & ~F.coalesce(F.col("media_type").isin(*BUILTIN_TYPES), F.lit(False))
    builtin_pages = explode_rows(
        decoded.filter(F.col("error").isNull()), ["file_id", "media_type"], "page_texts", "text", position="page_index"
    )
    pages = builtin_pages.select("file_id", "media_type", F.col("page_index").cast("int"), "text")
    for mtype, decode in decoders.items():
        handed = decoded.filter(needs_decoder & (F.col("media_type") == mtype))
        out = decode(handed).select("file_id", F.col("page_index").cast("int"), "text")
        pages = pages.unionByName(out.withColumn("media_type", F.lit(mtype)))
    handled = F.coalesce(F.col("media_type").isin(*decoders.keys()), F.lit(False)) if decoders else F.lit(False)
    rejects = decoded.filter(F.col("error").isNotNull() & ~(needs_decoder & handled)).select(
        "file_id", "media_type", F.when(needs_decoder, F.lit("needs_decoder")).otherwise(F.col("error")).alias("reason")
    )
    per_file = decoded.select(
        "file_id",
        "media_type",
        needs_decoder.alias("needs_decoder"),
        F.when(F.col("error").isNull(), F.size("page_texts")).alias("n_pages"),
    )
    if decoders:
        user_pages = pages.filter(F.col("media_type").isin(*decoders.keys()))
        counts = user_pages.groupBy("file_id").agg(F.count(F.lit(1)).alias("user_pages"))
        per_file = per_file.join(counts, "file_id", "left").withColumn(
            "n_pages", F.coalesce("n_pages", "user_pages")
        )
    summary = (
        per_file.groupBy("media_type")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count("n_pages").alias("decoded"),
            F.coalesce(F.sum("n_pages"), F.lit(0)).cast("long").alias("pages"),
            F.sum(F.col("needs_decoder").cast("long")).alias("needs_decoder"),
        )
        .select(
            "media_type",
            "files",
            "decoded",
            "pages",
            (F.col("files") - F.col("decoded")).alias("rejected"),
            "needs_decoder",
        )
    )
    return {"pages": pages, "rejects": rejects, "summary": summary}


def document_pages(files: DataFrame, per_page: int = LINES_PER_PAGE, keep: list[str] | None = None) -> DataFrame:
    """Pages of text, Markdown and HTML files in one pass over the file table.

    Columns: the ``keep`` columns (default file_id), page_index, page_count, text.
    This is the page table that the page algebra and the build jobs start from.
    """
    keep = keep or ["file_id"]
    typed = with_media_type(files) if "media_type" not in files.columns else files
    mt = F.col("media_type")
    decodable = typed.filter(mt.isin(*TEXT_TYPES, HTML_TYPE) & (F.octet_length("content") > 0)).select(
        *keep, "media_type", utf8_text(F.col("content")).alias("_text")
    ).filter(F.col("_text").isNotNull())
    text = F.col("_text")
    page_texts = F.when(mt.isin(*TEXT_TYPES), _joined(text_to_pages(text, per_page))).when(
        mt == HTML_TYPE, _joined(chunk_lines(F.transform(html_blocks(text), lambda b: b["text"]), per_page))
    )
    return (
        explode_rows(
            decodable.select(*keep, page_texts.alias("_pages")), keep, with_page_count("_pages"), "_p", position="page_index"
        ).select(
            *keep,
            F.col("page_index").cast("int"),
            F.col("_p.page_count").cast("int").alias("page_count"),
            F.col("_p.page").alias("text"),
        )
    )


def document_page_texts(files: DataFrame, per_page: int = LINES_PER_PAGE, keep: list[str] | None = None) -> DataFrame:
    """One row per text, Markdown or HTML file with its ordered ``page_texts`` array."""
    keep = keep or ["file_id"]
    typed = with_media_type(files) if "media_type" not in files.columns else files
    mt = F.col("media_type")
    decodable = typed.filter(mt.isin(*TEXT_TYPES, HTML_TYPE) & (F.octet_length("content") > 0)).select(
        *keep, "media_type", utf8_text(F.col("content")).alias("_text")
    ).filter(F.col("_text").isNotNull())
    text = F.col("_text")
    page_texts = F.when(mt.isin(*TEXT_TYPES), _joined(text_to_pages(text, per_page))).when(
        mt == HTML_TYPE, _joined(chunk_lines(F.transform(html_blocks(text), lambda b: b["text"]), per_page))
    )
    return decodable.select(*keep, page_texts.alias("page_texts"))
