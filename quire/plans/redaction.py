"""Redaction jobs over the pages of text and Markdown files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.patterns import PII_CLASSES, PRESETS
from ..operators import entities as ent
from ..operators import redaction as red
from ..session import materialize
from ..sources.tables import read_table
from ..sources.text_pages import paginate_text as _paginate
from .corpus import source_files

INVOICE_NUMBER = r"INV-\d{6}"
TOTAL_DUE = "Total Due"
ENTITY_LABELS = ("PERSON", "EMAIL", "PHONE", "SSN", "CREDIT_CARD")
ENTITY_THRESHOLD = 0.8


def text_pages(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """Pages of text and Markdown files (file_id, page_index, page_count, text, ...)."""
    return _paginate(source_files(spark, root), keep=keep or ["file_id"])


def searched_pages(pages: DataFrame, start: int = 0, limit: int | None = None) -> DataFrame:
    """The pages from index ``start`` on, ``limit`` of them at most, of every file."""
    if start < 0 or (limit is not None and limit < 0):
        raise ValueError("start and limit must not be negative")
    found = pages.where(F.col("page_index") >= start) if start else pages
    return found if limit is None else found.where(F.col("page_index") < start + limit)


def redact_regex(spark: SparkSession, root: str, pattern: str = INVOICE_NUMBER, start: int = 0, limit: int | None = None) -> DataFrame:
    """Marks of a regular expression (case-sensitive) on every page, or on ``limit`` pages from ``start`` on."""
    pages = searched_pages(text_pages(spark, root), start, limit).withColumn("marks", red.regex_marks(F.col("text"), pattern))
    return red.explode_marks(pages, ["file_id", "page_index"]).select("file_id", "page_index", "start", "end")


def redact_text(
    spark: SparkSession, root: str, literal: str = TOTAL_DUE, case_sensitive: bool = False, start: int = 0, limit: int | None = None
) -> DataFrame:
    """Marks of a literal (case ignored by default, Unicode-aware) on every page, or on ``limit`` pages from ``start`` on."""
    pages = searched_pages(text_pages(spark, root), start, limit).withColumn(
        "marks", red.text_marks(F.col("text"), literal, case_sensitive)
    )
    return red.explode_marks(pages, ["file_id", "page_index"]).select("file_id", "page_index", "start", "end")


def redact_preset(spark: SparkSession, root: str, presets=None, start: int = 0, limit: int | None = None) -> DataFrame:
    """Marks of the named personal-data presets (all 13 by default), one row per (mark, preset)."""
    names = list(presets) if presets is not None else list(PRESETS)
    pages = searched_pages(text_pages(spark, root), start, limit).withColumn("marks", red.preset_marks(F.col("text"), names))
    return red.explode_marks(pages, ["file_id", "page_index"]).select(
        "file_id", "page_index", F.col("label").alias("preset"), "start", "end"
    )


def apply_redactions(spark: SparkSession, root: str, literal: str = TOTAL_DUE) -> DataFrame:
    """Every page with the marks of all presets and of ``literal`` applied."""
    text = F.col("text")
    marks = F.concat(
        F.transform(red.preset_marks(text), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))),
        red.text_marks(text, literal, False),
    )
    pages = text_pages(spark, root).withColumn("marks", marks)
    return red.apply_marks(pages).select("file_id", "page_index", "text", "spans", "covered")


def redacted_corpus(pages: DataFrame) -> DataFrame:
    """Pages with all 13 presets marked and applied; keeps the per-preset marks in ``audit``."""
    marked = pages.withColumn("audit", red.lasting_marks(F.col("text")))
    return red.apply_marks(marked.withColumn("marks", F.col("audit")))


def redact_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Redacted text of every page, with merged span counts and characters blanked."""
    out = redacted_corpus(text_pages(spark, root))
    return out.select(
        "file_id", "page_index", "text", F.col("spans").alias("marks"), F.col("covered").alias("chars_redacted")
    )


def run_redact_corpus(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write redacted pages and an audit of spans (file, page, start, end, preset), without matched text."""
    done = redacted_corpus(text_pages(spark, root))
    pages = done.select(
        "file_id", "page_index", "text", F.col("spans").alias("marks"), F.col("covered").alias("chars_redacted")
    )
    pages.write.mode("overwrite").parquet(f"{out}/pages")
    audit = red.explode_marks(done, ["file_id", "page_index"], "audit").select(
        "file_id", "page_index", "start", "end", F.col("label").alias("preset")
    )
    audit.write.mode("overwrite").parquet(f"{out}/audit")
    return {"pages": spark.read.parquet(f"{out}/pages").count(), "audit": spark.read.parquet(f"{out}/audit").count()}


def pii_exposure(pages: DataFrame) -> DataFrame:
    """Per tenant: files, pages, files and pages with personal data, matches per class, and
    matches remaining after the four classes are redacted."""
    text = F.col("text")
    counted = pages.select(
        "tenant_id",
        "file_id",
        "page_index",
        *[red.count_matches(text, [name]).alias(col) for name, col in PII_CLASSES.items()],
        red.lasting_marks(text, list(PII_CLASSES)).alias("marks"),
        text,
    )
    applied = red.apply_marks(counted).withColumn("remaining", red.count_matches(F.col("text"), list(PII_CLASSES)))
    found = sum((F.col(c) for c in PII_CLASSES.values()), F.lit(0)) > 0
    return applied.groupBy("tenant_id").agg(
        F.sum((F.col("page_index") == 0).cast("long")).alias("files"),
        F.count(F.lit(1)).alias("pages"),
        F.countDistinct(F.when(found, F.col("file_id"))).alias("files_with_pii"),
        F.sum(found.cast("long")).alias("pages_with_pii"),
        *[F.sum(c).cast("long").alias(c) for c in PII_CLASSES.values()],
        F.sum("remaining").cast("long").alias("remaining"),
    )


def pii_exposure_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """How many files and pages of each tenant hold personal data, and what survives redaction."""
    return pii_exposure(text_pages(spark, root, keep=["file_id", "tenant_id"])).select(
        "tenant_id", "files", "pages", "files_with_pii", "pages_with_pii", "emails", "cards", "ipv4", "phones", "remaining"
    )


def entity_marks(
    detections: DataFrame, pages: DataFrame, labels=ENTITY_LABELS, threshold: float = ENTITY_THRESHOLD
) -> dict[str, DataFrame]:
    """Detections of an outside model kept as marks when label, score, offsets and page check out.

    Returns ``marks`` (file_id, page_index, start, end, label) and ``rejects``
    (detection_id, reason). Repeated deliveries of the same span count once.
    """
    wanted = [lab.strip().upper() for lab in labels]
    lengths = pages.select("file_id", "page_index", F.length("text").alias("_len"))
    det = detections.withColumn("_label", F.upper(F.trim("label")))
    joined = det.join(lengths, ["file_id", "page_index"], "left")
    reason = (
        F.when(~F.coalesce(F.col("_label").isin(*wanted), F.lit(False)), F.lit("label"))
        .when(F.col("score").isNull() | (F.col("score") < threshold), F.lit("score"))
        .when(F.col("start_offset") >= F.col("end_offset"), F.lit("offsets"))
        .when(F.col("_len").isNull(), F.lit("no_page"))
        .when((F.col("start_offset") < 0) | (F.col("end_offset") > F.col("_len")), F.lit("past_end"))
    )
    span = ["file_id", "page_index", "start_offset", "end_offset", "_label"]
    # Copies are counted among the accepted ones alone, so a rejected delivery never displaces a good one.
    ranked = joined.withColumn("_reason", reason).withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*span, F.col("_reason").isNull()).orderBy("detection_id"))
    )
    final_reason = F.when(F.col("_reason").isNull() & (F.col("_copy") > 1), F.lit("duplicate")).otherwise(F.col("_reason"))
    ranked = ranked.withColumn("_reason", final_reason)
    marks = ranked.filter(F.col("_reason").isNull()).select(
        "file_id",
        "page_index",
        F.col("start_offset").cast("int").alias("start"),
        F.col("end_offset").cast("int").alias("end"),
        F.col("_label").alias("label"),
    )
    rejects = ranked.filter(F.col("_reason").isNotNull()).select("detection_id", F.col("_reason").alias("reason"))
    return {"marks": marks, "rejects": rejects}


def redact_entities(spark: SparkSession, root: str) -> DataFrame:
    """Spans of outside-model detections that meet the criteria and threshold within page bounds."""
    detections = read_table(spark, root, "entity_detections")
    return entity_marks(detections, text_pages(spark, root))["marks"]


def leaks(df: DataFrame, kind: str, texts: Column) -> DataFrame:
    """Rows checked and preset matches left in their ``texts`` (an array), for one output kind."""
    found = F.aggregate(texts, F.lit(0).cast("long"), lambda n, text: n + red.count_matches(text, list(PRESETS)))
    suspect = F.exists(texts, lambda text: red.any_preset_match(text, list(PRESETS)))
    counted = F.sum(F.when(suspect, found).otherwise(0))
    return df.agg(F.count(F.lit(1)).alias("rows_checked"), F.coalesce(counted, F.lit(0)).cast("long").alias("leaks")).select(
        F.lit(kind).alias("kind"), "rows_checked", "leaks"
    )


def html_texts(html: Column) -> Column:
    """The texts between the tags of rendered HTML, with the character references that rendering writes decoded."""

    def decoded(text: Column) -> Column:
        for reference, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
            text = F.replace(text, F.lit(reference), F.lit(character))
        return text

    return F.transform(F.split(html, "<[^>]*>"), decoded)


def redaction_leak_audit(spark: SparkSession, root: str) -> DataFrame:
    """Preset matches left in redacted pages and annotations, and in everything derived from the pages."""
    from ..operators import extraction as ext
    from ..operators import outputs as outs
    from .annotations import current_annotations

    # The redacted pages feed six checks; they are computed once (13 preset
    # scans and the blanking per page) into the checkpoint folder.
    pages = materialize(
        redacted_corpus(text_pages(spark, root)).select("file_id", "page_index", "page_count", "text"), "redacted-pages"
    )
    notes = materialize(redacted_corpus(current_annotations(spark, root).select("text")).select("text"), "redacted-annotations")
    keys = ["file_id", "page_index"]
    text = F.array("text")
    parsed = F.from_json("json", "pages array<struct<plainText: string, keyValuePairs: array<struct<key: struct<text: string>, value: struct<text: string>>>>>")["pages"]

    def json_texts(read: Column) -> Column:
        pairs = F.flatten(F.transform(read, lambda p: F.flatten(F.transform(p["keyValuePairs"], lambda kv: F.array(kv["key"]["text"], kv["value"]["text"])))))
        return F.concat(F.transform(read, lambda p: p["plainText"]), pairs)

    parts = [
        leaks(pages, "pages", text),
        leaks(ext.table_cells(pages, keys), "cells", text),
        leaks(ext.key_values(pages, keys), "pairs", F.array("key", "value")),
        leaks(notes, "annotations", text),
        leaks(outs.to_markdown(pages, "file_id"), "markdown", F.array("markdown")),
        leaks(outs.to_html(pages, "file_id"), "html", html_texts(F.col("html"))),
        leaks(outs.to_content_json(pages, "file_id", plain=True, pairs=True), "json", red.let(parsed, json_texts)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def entity_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Detections dropped from redaction, with the reason (label, score, offsets, page, duplicate)."""
    detections = read_table(spark, root, "entity_detections")
    return entity_marks(detections, text_pages(spark, root))["rejects"]


SENSITIVE_CRITERIA = "names, email addresses, phone numbers, credit card numbers and social security numbers"


def detect_sensitive_entities(spark: SparkSession, root: str, criteria: str = SENSITIVE_CRITERIA) -> DataFrame:
    """Sensitive spans found by a token model trained on the outside detector's spans.

    The detections that pass the checks of :func:`entity_marks` (known label,
    score, offsets within the page) label the tokens of the text pages; the
    model learnt from them then marks every page, and the spans of the
    labels named by ``criteria`` are returned: file_id, page_index, start,
    end, label, score.
    """
    ent.criteria_labels(criteria)
    keys = ["file_id", "page_index"]
    pages = text_pages(spark, root)
    detections = read_table(spark, root, "entity_detections")
    marks = entity_marks(detections, pages, labels=ent.KNOWN_LABELS)["marks"]
    reported = pages.join(marks.select(*keys).distinct(), keys, "left_semi")
    fitted = ent.fit_entities(ent.labelled_tokens(ent.page_tokens(reported, keys), marks, keys))
    return ent.detect(fitted, pages, keys, criteria).select(*keys, "start", "end", "label", "score")
