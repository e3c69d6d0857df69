"""Annotations of built documents, after the documents' ordered actions.

A document starts with the annotations of the pages it reuses. Its actions
then merge annotation imports, remove annotations by redaction, and flatten
them into permanent overlays. Each annotation is one row that walks over its
document's actions (as many as the request lists), so no document's
annotations are ever gathered in one place. The actions come with the
document's parts, before these meet the annotations of their files: a file's
annotations multiply with its uses, and are not shuffled after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import annotations as ann
from .actions import doc_programs, in_scope, reaches, searches
from .assembly import on_parts
from .outputs import escape_html

#: Action types that merge an import, and the format it must have.
IMPORTS = {"applyInstantJson": "instant_json", "applyXfdf": "xfdf"}
FIELDS = ["annotation_id", "kind", "page_index", "x", "y", "width", "height", "text"]


def import_actions(actions: DataFrame) -> DataFrame:
    """Actions that merge an import, whose ``file`` names it as ``import:<import_id>``."""
    formats = F.create_map(*[F.lit(word) for pair in IMPORTS.items() for word in pair])
    return actions.where(F.col("a.type").isin(*IMPORTS)).select(
        "out_doc_id",
        "part_index",
        "action_index",
        F.try_element_at(formats, F.col("a.type")).alias("format"),
        F.regexp_extract("a.file", r"^import:(\d+)$", 1).try_cast("long").alias("import_id"),
        F.coalesce("a.ignorePageRotation", F.lit(False)).alias("as_drawn"),
        ((F.col("a.type") == "applyXfdf") & F.coalesce("a.richTextEnabled", F.lit(True))).alias("rich"),
    )


def import_contents(imports: DataFrame) -> dict[str, DataFrame]:
    """What every import holds by itself: its ``annotations``, all ids that it ``changes``, and the ``usable`` imports."""
    alone = imports.withColumn("file_id", F.col("import_id"))
    bundles = ann.parse_bundles(alone)
    xfdf = ann.import_xfdf(alone)
    events = ann.annotation_events(bundles["bundles"])
    keys = ["file_id", "annotation_id"]
    # An XFDF file's corners are measured from the bottom of the page: keep that distance, the page's height isn't known yet.
    bottom = F.lit(ann.PAGE_HEIGHT) - F.col("y") - F.col("height")
    notes = ann.current_state(events, keys).select("file_id", *FIELDS, F.lit(None).cast("double").alias("bottom"))
    notes = notes.unionByName(xfdf["annotations"].select("file_id", *FIELDS, bottom.alias("bottom")))
    changed = events.select(*keys).unionByName(xfdf["annotations"].select(*keys)).distinct()
    bad = bundles["rejects"].unionByName(xfdf["rejects"]).select("import_id")
    return {
        "annotations": notes.withColumnRenamed("file_id", "import_id"),
        "changes": changed.withColumnRenamed("file_id", "import_id"),
        "usable": imports.select("import_id", "format").join(bad, "import_id", "left_anti"),
    }


def _carried(parts: DataFrame, annotations: DataFrame) -> DataFrame:
    notes = annotations.select("file_id", *FIELDS).withColumnsRenamed({"file_id": "src_file_id", "page_index": "src_page_index"})
    inside = (F.col("src_page_index") - F.col("s")).cast("int")
    return on_parts(parts, notes).select(
        "out_doc_id", (F.col("offset") + inside).alias("page_index"), "page_count", "part_index", inside.alias("part_page_index"),
        F.col("part_pages").alias("part_page_count"), F.col("src_file_id").alias("file_id"), "page_width", "page_height",
        *[name for name in FIELDS if name != "page_index"], "program", "changed",
    )


def _merged(steps: DataFrame, notes: DataFrame, parts: DataFrame) -> DataFrame:
    """Annotations of the imports on the pages of the document, or of the part, that they are merged into."""
    placed = steps.withColumnRenamed("part_index", "into").join(notes.withColumnRenamed("page_index", "at"), "import_id")
    spans = parts.where("doc_error is null").select(
        "out_doc_id", "part_index", "offset", "page_count", F.col("part_pages").alias("part_page_count"), "page_width", "page_height", "program", "changed"
    )
    inside = F.col("at") - F.when(F.col("into").isNull(), F.col("offset")).otherwise(0)
    found = placed.join(spans, "out_doc_id").withColumn("part_page_index", inside)
    found = found.where((F.col("into").isNull() | (F.col("into") == F.col("part_index"))) & inside.between(0, F.col("part_page_count") - 1))
    born = F.struct(F.col("into").isNull().alias("doc_level"), "action_index")
    return found.withColumn("page_index", F.col("offset") + inside).withColumn("born", born).drop("into", "at", "offset", "action_index", "format", "import_id")


def _walk(program: Column) -> Column:
    """Fold an annotation over its document's actions: whether it lives, is flattened, and how its page was turned when it came."""
    born = F.col("born")

    def step(state: Column, x: Column) -> Column:
        a, kind = x["a"], x["a"]["type"]
        place = F.struct(x["doc_level"].alias("doc_level"), x["action_index"].alias("action_index"))
        present = state["alive"] & (born.isNull() | F.coalesce(place > born, F.lit(False)))
        hit = present & reaches(x)
        changes = F.exists(
            "changes",
            lambda c: (c["action_index"] == x["action_index"]) & c["part_index"].eqNullSafe(x["part_index"]),
        )
        replaced = present & in_scope(x) & ~state["flattened"] & F.coalesce(changes, F.lit(False))
        ids = F.from_json(a["annotationIds"], "array<string>")
        flattened = state["flattened"] | (hit & (kind == "flatten") & (a["annotationIds"].isNull() | F.coalesce(F.array_contains(ids, F.col("annotation_id")), F.lit(False))))
        # A flattened annotation is page content, so every search covers it.
        searched = state["flattened"] | F.coalesce(a["strategyOptions"]["includeAnnotations"], F.lit(True))
        match = F.coalesce(F.regexp_like(F.col("text"), x["pattern"]), F.lit(False))
        marked = state["marked"] | (hit & (kind == "createRedactions") & searches(x) & searched & match)
        removed = hit & (kind == "applyRedactions") & state["marked"]
        turned = (kind == "rotate") & ~present & reaches(x)
        return F.struct(
            (state["alive"] & ~replaced & ~removed).alias("alive"),
            F.coalesce(flattened, F.lit(False)).alias("flattened"),
            F.coalesce(marked, F.lit(False)).alias("marked"),
            F.when(turned, (state["turn"] + a["rotateBy"]) % 360).otherwise(state["turn"]).alias("turn"),
        )

    start = F.struct(F.lit(True).alias("alive"), F.lit(False).alias("flattened"), F.lit(False).alias("marked"), F.lit(0).alias("turn"))
    return F.aggregate(program, start, step)


def _upright(notes: DataFrame) -> DataFrame:
    """Boxes of XFDF annotations on the page itself, from corners given on the page as it was turned (or ``as_drawn``)."""
    turn = F.when(F.col("as_drawn"), 0).otherwise(F.col("state.turn"))
    wide, high, w, h = F.col("page_width"), F.col("page_height"), F.col("width"), F.col("height")
    left, side = F.col("x"), turn.isin(90, 270)
    top = F.when(side, wide).otherwise(high) - F.col("bottom") - h
    x = F.when(turn == 90, top).when(turn == 180, wide - left - w).when(turn == 270, wide - top - h).otherwise(left)
    y = F.when(turn == 90, high - left - w).when(turn == 180, high - top - h).when(turn == 270, left).otherwise(top)
    measured = F.col("bottom").isNotNull()
    box = {"x": x, "y": y, "width": F.when(side, h).otherwise(w), "height": F.when(side, w).otherwise(h)}
    return notes.withColumns({name: F.when(measured, value).otherwise(F.col(name)) for name, value in box.items()})


def document_annotations(parts: DataFrame, actions: DataFrame, annotations: DataFrame, imports: DataFrame) -> dict[str, DataFrame]:
    """Annotations on the pages of every built document once its actions have run.

    ``parts`` come from :func:`assembly.assemble`, ``actions`` from
    :func:`actions.parse_actions`, ``annotations`` are the current ones
    of the source files. The actions run in order:

    - applyInstantJson and applyXfdf replace annotations of the same id within
      the part or document, and remove skipped ids. Page numbers count within
      that part or document; annotations beyond its pages are left out.
    - createRedactions marks annotations whose text matches (unless
      ``includeAnnotations`` is false); applyRedactions removes marked ones.
    - flatten makes all or the listed annotations permanent: later imports
      neither replace nor remove them.

    ``annotations``: out_doc_id, page_index, part_index, file_id (null for
    imported ones), annotation_id, kind, x, y, width, height, text, rich_text
    (XHTML, for XFDF unless switched off), flattened. ``missing``: actions
    whose import is unknown, of another format, or can't be parsed.
    """
    steps = import_actions(actions.where("problem is null"))
    named = imports.join(steps.select("import_id"), "import_id", "left_semi")
    held = import_contents(named)
    change = F.struct("part_index", "action_index")
    known = steps.join(held["usable"], ["import_id", "format"], "left_semi")
    changes = known.join(held["changes"].where("annotation_id is not null"), "import_id").groupBy("out_doc_id", "annotation_id").agg(F.collect_set(change).alias("changes"))
    changed = changes.groupBy("out_doc_id").agg(F.map_from_entries(F.collect_list(F.struct("annotation_id", "changes"))).alias("changed"))
    acted = parts.join(doc_programs(actions), "out_doc_id", "left").join(changed, "out_doc_id", "left")
    both = _carried(acted, annotations).unionByName(_merged(known, held["annotations"], acted), allowMissingColumns=True)
    walked = (
        both.withColumn("changes", F.try_element_at("changed", F.col("annotation_id")))
        .withColumn("state", F.when(F.col("program").isNotNull(), _walk(F.col("program"))))
        .where(F.coalesce("state.alive", F.lit(True)))
    )
    rich = F.when(F.col("rich"), F.concat(F.lit("<p>"), escape_html(F.col("text")), F.lit("</p>")))
    return {
        "annotations": _upright(walked).select(
            "out_doc_id", "page_index", "part_index", "file_id", "annotation_id", "kind", "x", "y", "width", "height", "text",
            rich.alias("rich_text"), F.coalesce("state.flattened", F.lit(False)).alias("flattened"),
        ),
        "missing": steps.join(held["usable"], ["import_id", "format"], "left_anti").select("out_doc_id", "part_index", "action_index", "import_id", "format"),
    }
