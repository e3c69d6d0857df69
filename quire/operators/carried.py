"""What output documents take over from the files that their pages come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .annotations import chain_depth, link_action_steps

LINK = "doc/link"


def carry_annotations(pages: DataFrame, parts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Current annotations of source files on every output page made from their page.

    ``pages`` and ``parts`` come from :func:`assembly.assemble`. A page used
    twice carries its annotations twice. A link whose action chain leads to a
    page of its file gets ``target_page``, where that page lies in the same
    part, or null where the part leaves it out; ``lost`` marks such links.
    """
    links = annotations.where((F.col("kind") == LINK) & F.col("action").isNotNull()).select("file_id", "annotation_id", "action")
    steps = link_action_steps(links, chain_depth(links)).where("action_type = 'goTo'")
    page = F.struct(F.col("target").try_cast("int").alias("page"))
    targets = steps.groupBy("file_id", "annotation_id").agg(F.min_by(page, "depth").alias("to"))
    notes = annotations.select("file_id", F.col("page_index").alias("src_page_index"), "annotation_id", "kind")
    notes = notes.join(targets, ["file_id", "annotation_id"], "left")
    used = pages.where("error is null").select("out_doc_id", "page_index", "part_index", F.col("src_file_id").alias("file_id"), "src_page_index")
    carried = used.join(notes, ["file_id", "src_page_index"])
    spans = parts.where("doc_error is null").select("out_doc_id", "part_index", "s", "e", "offset").distinct()
    inside = F.col("to.page").between(F.col("s"), F.col("e"))
    placed = carried.join(spans, ["out_doc_id", "part_index"]).withColumn(
        "target_page", F.when(inside, F.col("offset") + F.col("to.page") - F.col("s")).cast("int")
    )
    lost = F.col("to").isNotNull() & F.col("target_page").isNull()
    return placed.select("out_doc_id", "page_index", "part_index", "file_id", "annotation_id", "kind", "target_page", lost.alias("lost"))


def file_changes(files: DataFrame, imports: DataFrame) -> DataFrame:
    """file_id and changed_at, when each file or its markup last changed.

    An import equal to the one just before it changes nothing.
    """
    order = Window.partitionBy("file_id").orderBy("received_at", "import_id")
    content = F.sha2(F.to_json(F.struct("format", "payload")).cast("binary"), 256)
    hashed = imports.select("file_id", "received_at", "import_id", content.alias("content"))
    fresh = hashed.withColumn("before", F.lag("content").over(order)).where("before is null or before <> content")
    times = files.select("file_id", F.col("uploaded_at").alias("at")).unionByName(
        fresh.join(files.select("file_id"), "file_id", "left_semi").select("file_id", F.col("received_at").alias("at"))
    )
    return times.groupBy("file_id").agg(F.max("at").alias("changed_at"))


def stale_documents(parts: DataFrame, files: DataFrame, imports: DataFrame, layers: DataFrame) -> DataFrame:
    """Each requested document with a known file: when a file it depends on last changed, and whether that was after the request.

    A part depends on its file, the file's annotation imports and the layer
    that it names, if any; layer names are compared trimmed and in lower
    case. Parts whose file isn't known only count for the time of the request.
    """
    name = F.lower(F.trim("layer"))
    saved = layers.groupBy("file_id", name.alias("layer")).agg(F.max("saved_at").alias("saved_at"))
    requested = parts.groupBy("out_doc_id").agg(F.max("submitted_at").alias("submitted_at"))
    used = parts.select("out_doc_id", F.col("src_file_id").alias("file_id"), name.alias("layer")).distinct()
    changed = used.join(file_changes(files, imports), "file_id").join(saved, ["file_id", "layer"], "left")
    latest = changed.groupBy("out_doc_id", "file_id").agg(F.max(F.greatest("changed_at", "saved_at")).alias("changed_at"))
    late = F.col("changed_at") > F.col("submitted_at")
    found = latest.join(requested, "out_doc_id").groupBy("out_doc_id", "submitted_at").agg(
        F.max("changed_at").alias("changed_at"), F.count_if(late).alias("changed_files")
    )
    return found.withColumn("stale", F.col("changed_files") > 0)
