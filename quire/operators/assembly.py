"""Assembling output documents from an ordered manifest of parts.

A part names a file (kinds file, document, html) with an inclusive page
range, or asks for blank pages (kind new_page). Parts are resolved first as
a small table of their own: each part learns its source page count (one
row per file from the page table), checks its range, and gets its page
offset within the output document from a running sum over the document's
parts. This part table is small (no text) and is read by several branches,
so it is computed once into the checkpoint folder rather than re-deriving
page counts from the corpus in each. Only then are pages pulled in, with one equi-join on the file id
and the run of pages plus a range condition, so page text crosses the network once. A document
fails whole when any part fails; it then gives one row naming the failing
part and no pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranges import range_is_valid, resolve_range
from ..session import materialize
from .layout import with_page_size

FILE_KINDS = ("file", "document", "html")
BLANK_KIND = "new_page"

#: Pages of a file that meet its parts together; a long file that many parts use so spreads over many tasks.
RUN_PAGES = 256


def distinct_parts(parts: DataFrame) -> DataFrame:
    """One part row per (out_doc_id, part_index).

    Resent identical copies count once. Where differing rows share an index,
    the latest submitted replaces the earlier ones, with the remaining columns
    breaking ties so the choice does not depend on row order. This is one
    aggregation with map-side combining.
    """
    keys = ["out_doc_id", "part_index"]
    rest = [c for c in parts.columns if c not in keys and c != "submitted_at"]
    order = (["submitted_at"] if "submitted_at" in parts.columns else []) + rest
    latest = F.max(F.struct(*order)).alias("_p")
    return parts.groupBy(*keys).agg(latest).select(*keys, "_p.*").select(*parts.columns)


def replaced_parts(parts: DataFrame) -> DataFrame:
    """Part rows that a later, differing one with the same index replaced; resent copies aren't among them."""
    content = [c for c in parts.columns if c != "submitted_at"]
    return parts.select(*content).subtract(distinct_parts(parts).select(*content))


def blank_count(parts: DataFrame):
    return F.coalesce(F.col("blank_count"), F.lit(1))


def resolve_parts(parts: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per part with its range, page count, offset and the document's outcome.

    Adds: src_count, s, e (resolved range, file parts), part_pages,
    part_error, offset (pages before this part), page_count (the document's
    total), doc_error and failed_part (first failing part of the document).
    """
    counts = pages.filter(F.col("page_index") == 0).select(
        F.col("file_id").alias("_fid"), F.col("page_count").alias("src_count")
    )
    joined = parts.join(counts, parts["src_file_id"] == counts["_fid"], "left").drop("_fid")
    n = F.col("src_count")
    s, e = resolve_range(F.col("page_start"), F.col("page_end"), n)
    is_file = F.col("kind").isin(*FILE_KINDS)
    is_blank = F.col("kind") == BLANK_KIND
    staged = joined.withColumn("s", F.when(is_file, s)).withColumn("e", F.when(is_file, e))
    part_error = (
        F.when(is_file & n.isNull(), F.lit("unknown_file"))
        .when(is_file & ~range_is_valid(F.col("s"), F.col("e"), n), F.lit("range"))
        .when(is_blank & (blank_count(staged) < 1), F.lit("blank_count"))
        .when(~is_file & ~is_blank, F.lit("kind"))
    )
    part_pages = F.when(is_file, F.col("e") - F.col("s") + 1).when(is_blank, blank_count(staged))
    staged = with_page_size(
        staged.withColumn("part_error", part_error).withColumn("part_pages", F.when(part_error.isNull(), part_pages).cast("int"))
    )
    doc = Window.partitionBy("out_doc_id")
    ordered = doc.orderBy("part_index").rowsBetween(Window.unboundedPreceding, -1)
    first_failure = F.min(F.when(F.col("part_error").isNotNull(), F.struct("part_index", "part_error"))).over(doc)
    return (
        staged.withColumn("offset", F.coalesce(F.sum("part_pages").over(ordered), F.lit(0)).cast("int"))
        .withColumn("page_count", F.sum("part_pages").over(doc).cast("int"))
        .withColumn("failed_part", first_failure["part_index"])
        .withColumn("doc_error", first_failure["part_error"])
    )


def resolved_parts(parts: DataFrame, pages: DataFrame) -> DataFrame:
    """The part table of :func:`resolve_parts`, computed once for all its readers."""
    return materialize(resolve_parts(distinct_parts(parts), pages), "build-parts")


def on_parts(resolved: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (``src_file_id``, ``src_page_index`` and more) once for every part that uses their page, with the part's columns but ``kind``.

    ``resolved`` comes from :func:`resolve_parts`; parts of failed documents use no page.
    """
    run = lambda page: F.floor(page / RUN_PAGES)
    used = resolved.where(F.col("doc_error").isNull() & F.col("kind").isin(*FILE_KINDS)).drop("kind")
    used = used.withColumn("_run", F.explode(F.sequence(run(F.col("s")), run(F.col("e")))))
    placed = rows.withColumn("_run", run(F.col("src_page_index"))).hint("merge")
    return used.join(placed, ["src_file_id", "_run"]).where(F.col("src_page_index").between(F.col("s"), F.col("e"))).drop("_run")


def placed_pages(stretches: DataFrame, pages: DataFrame, of_parts: tuple[str, ...] = (), of_pages: tuple[str, ...] = ()) -> DataFrame:
    """Every page of the documents that assembled, with the columns of :func:`assemble` and those named.

    ``stretches`` are resolved parts, or pieces of them, with the ``first``
    and ``last`` page that they cover, counted within the part. ``of_parts``
    names further columns of theirs, ``of_pages`` further ones of ``pages``.
    What parts and pages bring along needs no join once pages have multiplied.
    """
    src = pages.select(F.col("file_id").alias("src_file_id"), F.col("page_index").alias("src_page_index"), "text", *of_pages)
    common = [
        "out_doc_id",
        "page_count",
        "part_index",
        F.col("part_pages").alias("part_page_count"),
        F.col("page_width").alias("width"),
        F.col("page_height").alias("height"),
    ]
    covered = stretches.withColumn("e", F.col("s") + F.col("last")).withColumn("s", F.col("s") + F.col("first"))
    inside = F.col("src_page_index") - F.col("s") + F.col("first")
    from_files = on_parts(covered, src).select(
        *common[:1],
        (F.col("offset") + inside).cast("int").alias("page_index"),
        *common[1:],
        inside.cast("int").alias("part_page_index"),
        "src_file_id",
        F.col("src_page_index").cast("int").alias("src_page_index"),
        "text",
        *of_parts,
        *of_pages,
    )
    blanks = (
        stretches.filter(F.col("doc_error").isNull() & (F.col("kind") == BLANK_KIND))
        .select("*", F.explode(F.sequence("first", "last")).alias("_b"))
        .select(
            *common[:1],
            (F.col("offset") + F.col("_b")).cast("int").alias("page_index"),
            *common[1:],
            F.col("_b").cast("int").alias("part_page_index"),
            F.lit(None).cast("long").alias("src_file_id"),
            F.lit(None).cast("int").alias("src_page_index"),
            F.lit("").alias("text"),
            *of_parts,
        )
    )
    return from_files.unionByName(blanks, allowMissingColumns=True).withColumn("error", F.lit(None).cast("string"))


def failed_parts(resolved: DataFrame) -> DataFrame:
    """out_doc_id, part_index, src_file_id and error of the part that failed, one row per failed document."""
    return (
        resolved.filter(F.col("doc_error").isNotNull() & (F.col("part_index") == F.col("failed_part")))
        .select(
            "out_doc_id",
            "part_index",
            "src_file_id",
            F.concat(F.lit("part "), F.col("part_index").cast("string"), F.lit(": "), F.col("doc_error")).alias("error"),
        )
        .dropDuplicates(["out_doc_id"])
    )


def assemble(parts: DataFrame, pages: DataFrame) -> dict[str, DataFrame]:
    """Pages of every output document, and its resolved parts.

    ``pages``: out_doc_id, page_index, page_count, part_index,
    part_page_index, part_page_count, src_file_id, src_page_index, text,
    width, height, error. Failed documents give one row with page_index
    null, the failing part_index and error ``part <i>: <reason>``.
    ``parts``: the resolved part table of :func:`resolve_parts`.
    """
    resolved = resolved_parts(parts, pages)
    whole = resolved.withColumn("first", F.lit(0)).withColumn("last", F.col("part_pages") - 1)
    return {"pages": placed_pages(whole, pages).unionByName(failed_parts(resolved), allowMissingColumns=True), "parts": resolved}


def blank_pages(parts: DataFrame) -> dict[str, DataFrame]:
    """Blank pages asked for by new_page parts, and parts asking for fewer than one.

    ``pages``: out_doc_id, part_index, page_index, width, height, text.
    ``errors``: out_doc_id, part_index, blank_count, error.
    """
    blank = with_page_size(
        distinct_parts(parts).filter(F.col("kind") == BLANK_KIND).withColumn("_n", blank_count(parts))
    )
    pages = blank.filter(F.col("_n") >= 1).select(
        "out_doc_id",
        "part_index",
        F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("page_index"),
        F.col("page_width").alias("width"),
        F.col("page_height").alias("height"),
        F.lit("").alias("text"),
    ).withColumn("page_index", F.col("page_index").cast("int"))
    errors = blank.filter(F.col("_n") < 1).select(
        "out_doc_id", "part_index", "blank_count", F.lit("blank_count below 1").alias("error")
    )
    return {"pages": pages, "errors": errors}


def lookup_documents(parts: DataFrame, pages: DataFrame, files: DataFrame, layers: DataFrame) -> DataFrame:
    """Document parts checked against the stored files: found, layer, pages selected.

    Identical part rows count once; differing ones that share an index all
    stay. Every stored file has the default layer, which a null or blank
    layer means; other layers are looked up in ``layers`` by trimmed,
    lower-case name.
    """
    counts = pages.filter(F.col("page_index") == 0).select(
        F.col("file_id").alias("_fid"), F.col("page_count").alias("_n")
    )
    name = F.lower(F.trim(F.col("layer")))
    stored = files.select(F.col("file_id").alias("src_file_id"), F.lit(True).alias("_stored")).distinct()
    saved = layers.select(F.col("file_id").alias("src_file_id"), name.alias("_layer"), F.lit(True).alias("_saved")).distinct()
    doc_parts = parts.filter(F.col("kind") == "document").distinct().withColumn("_layer", name)
    doc_parts = doc_parts.join(stored, "src_file_id", "left").join(saved, ["src_file_id", "_layer"], "left")
    joined = doc_parts.join(counts, doc_parts["src_file_id"] == counts["_fid"], "left")
    s, e = resolve_range(F.col("page_start"), F.col("page_end"), F.col("_n"))
    valid = F.coalesce(range_is_valid(s, e, F.col("_n")), F.lit(False))
    has_layer = (F.coalesce("_layer", F.lit("")) == "") | F.col("_saved").isNotNull()
    return joined.select(
        "out_doc_id",
        "part_index",
        F.col("_n").isNotNull().alias("found"),
        (F.col("_stored").isNotNull() & has_layer).alias("layer_ok"),
        F.when(valid, e - s + 1).otherwise(F.lit(0)).cast("int").alias("pages_selected"),
    )


def merge_documents(parts: DataFrame, pages: DataFrame) -> DataFrame:
    """Concatenate whole files in part order for documents made only of plain file parts.

    Documents with fewer than two such parts (or any other kind of part, or
    a page range) are rejected with one error row.
    """
    uniq = distinct_parts(parts)
    plain = (F.col("kind") == "file") & F.col("page_start").isNull() & F.col("page_end").isNull()
    per_doc = uniq.groupBy("out_doc_id").agg(
        F.count(F.lit(1)).alias("_parts"), F.sum(plain.cast("int")).alias("_plain")
    )
    eligible = per_doc.filter(F.col("_parts") == F.col("_plain"))
    chosen = uniq.join(eligible, "out_doc_id", "left_semi")
    assembled = assemble(chosen, pages)["pages"]
    sizes = eligible.select("out_doc_id", "_parts")
    out = assembled.join(sizes, "out_doc_id")
    good = out.filter(F.col("_parts") >= 2).select(
        "out_doc_id", "page_index", "page_count", "part_index", "src_file_id", "src_page_index", "error"
    )
    rejected = eligible.filter(F.col("_parts") < 2).select(
        "out_doc_id",
        F.lit(None).cast("int").alias("page_index"),
        F.lit(None).cast("int").alias("page_count"),
        F.lit(None).cast("int").alias("part_index"),
        F.lit(None).cast("long").alias("src_file_id"),
        F.lit(None).cast("int").alias("src_page_index"),
        F.lit("merge needs at least two documents").alias("error"),
    )
    return good.unionByName(rejected)
