"""Build jobs: assemble requested documents, run their actions, price and route them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranges import range_is_valid, resolve_range
from ..functions.text import BUILTIN_TYPES, media_type
from ..operators import actions as act
from ..operators import assembly as asm
from ..operators import carried
from ..operators import extraction as ext
from ..operators import layout as lay
from ..operators import markup
from ..operators import outputs as outs
from ..session import materialize, scratch_path
from ..sources.tables import read_table
from .annotations import current_annotations, imports
from .corpus import corpus_pages


def build_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "parts": read_table(spark, root, "build_parts"),
        "actions": read_table(spark, root, "build_actions"),
        "pages": corpus_pages(spark, root),
    }


def scanned_pages(files: DataFrame, words: DataFrame) -> DataFrame:
    """Pages without text for every file that only recognition can read, up to the last page with a word."""
    scans = files.where(~F.coalesce(media_type(F.col("content_type"), F.col("path")).isin(*BUILTIN_TYPES), F.lit(False))).select("file_id")
    sizes = words.groupBy("file_id").agg((F.max("page_index") + 1).cast("int").alias("page_count")).where("page_count > 0")
    page = F.explode(F.sequence(F.lit(0), F.col("page_count") - 1))
    return sizes.join(scans, "file_id", "left_semi").select("file_id", page.alias("page_index"), "page_count", F.lit("").alias("text"))


def built_documents(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Documents assembled from decoded and scanned files, their actions, and the pages that result."""
    src = build_inputs(spark, root)
    words = read_table(spark, root, "ocr_words")
    scans = scanned_pages(read_table(spark, root, "source_files"), words)
    pages = src["pages"].select(*scans.columns).unionByName(scans)
    parts = asm.resolved_parts(src["parts"], pages)
    # Parsed actions (one row per action) are read by several branches; computing them once
    # also keeps their JSON parsing and checks out of every later plan.
    actions = materialize(act.parse_actions(src["actions"]), "build-actions")
    reading = actions.where("a.type = 'ocr'").join(parts, "out_doc_id").select(F.col("src_file_id").alias("file_id"))
    # Dealt by page, as the words of one long file would else all be put in order by one task.
    read = words.join(reading, "file_id", "left_semi").repartition("file_id", "page_index")
    ran = act.apply_actions(pages, parts, actions, recognised=ext.ocr_page_text(read))
    return {"parts": parts, "actions": actions, "ran": ran}


def assembled(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    src = build_inputs(spark, root)
    return asm.assemble(src["parts"], src["pages"])


def assemble_documents(spark: SparkSession, root: str) -> DataFrame:
    """Page list of every requested output document; failed documents name the failing part."""
    return assembled(spark, root)["pages"].select(
        "out_doc_id", "page_index", "page_count", "part_index", "src_file_id", "src_page_index", "text", "error"
    )


def blank_pages(spark: SparkSession, root: str) -> DataFrame:
    """Blank pages asked for by new-page parts."""
    return asm.blank_pages(read_table(spark, root, "build_parts"))["pages"]


def replaced_parts(spark: SparkSession, root: str) -> DataFrame:
    """Requested parts left out because a later request names another part under the same index."""
    return asm.replaced_parts(read_table(spark, root, "build_parts"))


def lookup_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents named by document parts: found, layer and pages selected."""
    src = build_inputs(spark, root)
    files, layers = read_table(spark, root, "source_files"), read_table(spark, root, "stored_layers")
    return asm.lookup_documents(src["parts"], src["pages"], files, layers)


def merge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Whole files concatenated in part order, for documents made only of whole-file parts."""
    src = build_inputs(spark, root)
    return asm.merge_documents(src["parts"], src["pages"])


def set_page_layout(spark: SparkSession, root: str) -> DataFrame:
    """Page and content boxes of each part's layout request."""
    return lay.set_page_layout(read_table(spark, root, "build_parts").distinct())


def set_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Title and author of each output document after its setMetadata actions."""
    return act.metadata(act.parse_actions(read_table(spark, root, "build_actions")))


def actions_run(spark: SparkSession, root: str, types=None, doc_level_only: bool = False) -> DataFrame:
    src = build_inputs(spark, root)
    parts = asm.resolved_parts(src["parts"], src["pages"])
    return act.apply_actions(src["pages"], parts, act.parse_actions(src["actions"]), types, doc_level_only)


def apply_actions(spark: SparkSession, root: str) -> DataFrame:
    """Every assembled page after its document's ordered part and document actions; scanned files count as pages to recognise."""
    return built_documents(spark, root)["ran"].select(
        "out_doc_id",
        "page_index",
        "page_count",
        "part_index",
        "rotation",
        "label",
        F.coalesce(F.size("marks"), F.lit(0)).alias("staged_marks"),
        F.coalesce(F.size("overlays"), F.lit(0)).alias("overlays"),
        F.array_join("applied", ",").alias("applied"),
        "text",
        "error",
    )


def rotate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Rotation of every assembled page after the document-level rotate actions."""
    ran = actions_run(spark, root, types=("rotate",), doc_level_only=True)
    ran = ran.filter(~F.coalesce(F.col("error").startswith("part "), F.lit(False)))
    return ran.select("out_doc_id", "page_index", "rotation", "error")


def set_page_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label of each labelled page; later entries win."""
    ran = actions_run(spark, root, types=("setPageLabels",), doc_level_only=True)
    return ran.filter(F.col("label").isNotNull()).select("out_doc_id", "page_index", "label")


def watermarks(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """One row per (page, watermark action) of the given kind ('text' or 'image').

    Each action reaches the pages in its range: a part action's range counts
    within its part, a document action's within the document. An action with
    a unit other than pt or %, or an invalid range, gives one error row.
    """
    src = build_inputs(spark, root)
    built = asm.assemble(src["parts"], src["pages"])["pages"].filter(F.col("error").isNull())
    parsed = act.parse_actions(src["actions"]).filter(F.col("a.type") == "watermark")
    field = "text" if kind == "text" else "image"
    chosen = parsed.filter(F.col(f"a.{field}").isNotNull())
    doc_level = F.col("w.part_index").isNull()
    pages = built.alias("p")
    w = chosen.alias("w")
    cond = (F.col("p.out_doc_id") == F.col("w.out_doc_id")) & (doc_level | (F.col("p.part_index") == F.col("w.part_index")))
    joined = pages.join(w, cond)
    i = F.when(doc_level, F.col("p.page_index")).otherwise(F.col("p.part_page_index"))
    n = F.when(doc_level, F.col("p.page_count")).otherwise(F.col("p.part_page_count"))
    s, e = resolve_range(F.col("w.a.pages.start"), F.col("w.a.pages.end"), n)
    ok_range = range_is_valid(s, e, n)
    box = lay.watermark_box(F.col("w.a"), F.col("p.width"), F.col("p.height"))
    good = joined.filter(F.col("w.problem").isNull() & ok_range & i.between(s, e))
    cols = [
        F.col("p.out_doc_id").alias("out_doc_id"),
        F.col("p.page_index").alias("page_index"),
        F.col("w.action_index").alias("action_index"),
        (F.col("w.a.text").alias("text") if kind == "text" else F.col("w.a.image").alias("asset_id")),
        box["x"].alias("x"),
        box["y"].alias("y"),
        box["width"].alias("width"),
        box["height"].alias("height"),
    ]
    if kind == "text":
        cols.append(F.coalesce(F.col("w.a.rotation"), F.lit(0.0)).alias("rotation"))
    cols.append(F.coalesce(F.col("w.a.opacity"), F.lit(1.0)).alias("opacity"))
    rows = good.select(*cols, F.lit(None).cast("string").alias("error"))
    bad = (
        joined.filter((i == 0) & (F.col("w.problem").isNotNull() | ~ok_range))
        .select(
            F.col("p.out_doc_id").alias("out_doc_id"),
            F.col("w.action_index").alias("action_index"),
            F.coalesce(F.col("w.problem"), F.lit("range")).alias("error"),
        )
        .dropDuplicates(["out_doc_id", "action_index", "error"])
    )
    return rows.unionByName(bad, allowMissingColumns=True).select(*[c for c in rows.columns])


def watermark_text(spark: SparkSession, root: str) -> DataFrame:
    """Text watermark overlays with their boxes; page text is unchanged."""
    return watermarks(spark, root, "text")


def watermark_image(spark: SparkSession, root: str) -> DataFrame:
    """Image watermark overlays; the image is referenced by asset id."""
    return watermarks(spark, root, "image").filter(F.col("error").isNull()).drop("error")


def watermark_assets(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct watermark image once, however many pages use it."""
    return watermark_image(spark, root).select("asset_id").distinct()


def output_requests(spark: SparkSession, root: str) -> DataFrame:
    return outs.parse_output_requests(read_table(spark, root, "build_actions"))


def estimate_cost(spark: SparkSession, root: str) -> DataFrame:
    """Units and cost per feature and document, with subtotals and a grand total."""
    src = build_inputs(spark, root)
    built = asm.assemble(src["parts"], src["pages"])
    rates = read_table(spark, root, "credit_rates")
    return outs.estimate_cost(built["parts"], act.parse_actions(src["actions"]), outs.parse_output_requests(src["actions"]), rates)


def build_outputs(built: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Every requested document rendered in its output format (one row per document)."""
    return outs.render_requests(built["ran"], requests)


def built_annotations(spark: SparkSession, root: str, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Annotations of the built documents after their actions, and actions whose import is missing; failed documents have none."""
    failed = act.failed_documents(built["parts"], built["actions"]).select("out_doc_id")
    parts, actions = (built[name].join(failed, "out_doc_id", "left_anti") for name in ("parts", "actions"))
    return markup.document_annotations(parts, actions, current_annotations(spark, root), imports(spark, root))


def annotate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Annotations on the pages of every output document after imports, redactions and flattening, in the order requested."""
    return built_annotations(spark, root, built_documents(spark, root))["annotations"]


def missing_imports(spark: SparkSession, root: str) -> DataFrame:
    """Actions that ask for an annotation import that isn't there, has another format or can't be parsed."""
    return built_annotations(spark, root, built_documents(spark, root))["missing"]


def convert_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Status, MIME type and filename of each requested conversion."""
    src = build_inputs(spark, root)
    built = asm.assemble(src["parts"], src["pages"])
    return outs.conversion_status(built["pages"], outs.parse_output_requests(src["actions"]))


def build_documents(spark: SparkSession, root: str) -> DataFrame:
    """Whole build: assemble, run actions, render each document in its requested format."""
    return build_outputs(built_documents(spark, root), output_requests(spark, root)).select(
        "out_doc_id", "format", "status", "mime_type", "filename", "content", "error"
    )


def route_results(spark: SparkSession, root: str) -> DataFrame:
    """Success flag, failing step and reason of every build request, found without building any page. Scanned files count as unknown."""
    src = build_inputs(spark, root)
    parts = asm.resolved_parts(src["parts"], src["pages"])
    failures = act.failed_documents(parts, materialize(act.parse_actions(src["actions"]), "build-actions"))
    return outs.request_status(output_requests(spark, root), failures).select(
        "out_doc_id",
        (F.col("status") == "ok").alias("success"),
        "step",
        "error",
    )


def run_build(spark: SparkSession, root: str, out: str, strict: bool = False) -> dict[str, int]:
    """Write rendered outputs partitioned by format, rejects with their reason, and the documents' annotations.

    The rendered documents are computed once into a staging table under the
    session's checkpoint root, which cuts the lineage before both writes. In
    strict mode a single reject fails the job before any output is written,
    naming the rejected document.
    """
    staging = scratch_path(spark, f"build-{uuid.uuid4().hex}")
    built = built_documents(spark, root)
    build_outputs(built, output_requests(spark, root)).write.mode("overwrite").parquet(staging)
    routed = spark.read.parquet(staging)
    rejects = routed.filter(F.col("status") != "ok")
    if strict:
        first = rejects.select("out_doc_id", "step", "error").limit(1).collect()
        if first:
            row = first[0]
            raise RuntimeError(f"build request {row['out_doc_id']} rejected at {row['step']}: {row['error']}")
    ok = routed.filter(F.col("status") == "ok")
    ok.select("out_doc_id", "format", "mime_type", "filename", "content").write.mode("overwrite").partitionBy(
        "format"
    ).parquet(f"{out}/outputs")
    rejects.select("out_doc_id", "format", "status", "step", "error").write.mode("overwrite").parquet(f"{out}/rejects")
    marked = built_annotations(spark, root, built)
    marked["annotations"].write.mode("overwrite").parquet(f"{out}/annotations")
    marked["missing"].write.mode("overwrite").parquet(f"{out}/missing_imports")
    replaced_parts(spark, root).write.mode("overwrite").parquet(f"{out}/replaced_parts")
    written = spark.read.parquet(f"{out}/outputs")
    bad = spark.read.parquet(f"{out}/rejects")
    counts = {"ok": written.count()}
    for row in bad.groupBy("status").count().collect():
        counts[row["status"]] = row["count"]
    return counts


def carried_annotations(spark: SparkSession, root: str) -> DataFrame:
    built = assembled(spark, root)
    return carried.carry_annotations(built["pages"], built["parts"], materialize(current_annotations(spark, root), "annotations"))


def carry_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Annotations of source files on the output pages that reuse theirs, with link targets renumbered."""
    return carried_annotations(spark, root).drop("lost")


def lost_link_targets(spark: SparkSession, root: str) -> DataFrame:
    """Carried links whose target page their part leaves out."""
    return carried_annotations(spark, root).where("lost").select("out_doc_id", "page_index", "part_index", "file_id", "annotation_id")


def stale_documents(spark: SparkSession, root: str) -> DataFrame:
    """Output documents, and whether a file, its markup or a layer changed after their request."""
    tables = [read_table(spark, root, name) for name in ("build_parts", "source_files", "annotation_imports", "stored_layers")]
    return carried.stale_documents(*tables)
