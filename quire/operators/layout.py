"""Page geometry: layout requests to page and content boxes, watermark boxes.

All units are points with the origin at the top left. Named sizes are
portrait; ``portrait`` puts the smaller side as width, ``landscape`` the
larger, and no orientation keeps the size as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_json_object

LETTER = (612.0, 792.0)

# Named page sizes in points (width x height, portrait).
PAGE_SIZES: dict[str, tuple[float, float]] = {
    "A0": (2384.0, 3370.0),
    "A1": (1684.0, 2384.0),
    "A2": (1191.0, 1684.0),
    "A3": (842.0, 1191.0),
    "A4": (595.0, 842.0),
    "A5": (420.0, 595.0),
    "A6": (298.0, 420.0),
    "A7": (210.0, 298.0),
    "A8": (147.0, 210.0),
    "Letter": (612.0, 792.0),
    "Legal": (612.0, 1008.0),
}

LAYOUT = T.StructType(
    [
        T.StructField("orientation", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField(
            "margin",
            T.StructType([T.StructField(s, T.DoubleType()) for s in ("left", "top", "right", "bottom")]),
        ),
    ]
)


def _size_map(index: int) -> Column:
    return F.create_map(*[x for k, v in PAGE_SIZES.items() for x in (F.lit(k), F.lit(v[index]))])


BOXES = ("width", "height", "content_x", "content_y", "content_width", "content_height")


def with_layout(df: DataFrame, layout_col: str = "layout", prefix: str = "") -> DataFrame:
    """Add resolved page and content boxes of a layout JSON column.

    Adds ``{prefix}width``, ``height``, ``content_x``, ``content_y``,
    ``content_width``, ``content_height`` (null unless valid), ``valid`` and
    ``parsed`` (false when the JSON does not parse). The JSON is parsed once
    per row: each step is its own projection, so the optimizer keeps the
    parse as one expression instead of copying it into every derived value.
    """
    raw = F.col(layout_col)
    staged = df.withColumn("_lay", F.from_json(raw, LAYOUT)).withColumn(
        "_lay_parsed", is_json_object(raw)
    )
    size = F.col("_lay.size")
    custom = F.trim(size).startswith("{")
    staged = staged.select(
        "*",
        F.when(custom, F.get_json_object(size, "$.width").cast("double")).otherwise(F.try_element_at(_size_map(0), size)).alias("_w0"),
        F.when(custom, F.get_json_object(size, "$.height").cast("double")).otherwise(F.try_element_at(_size_map(1), size)).alias("_h0"),
        F.col("_lay.orientation").alias("_orient"),
        *[F.coalesce(F.col(f"_lay.margin.{m}"), F.lit(0.0)).alias(f"_m_{m}") for m in ("left", "top", "right", "bottom")],
    )
    w0, h0, orient = F.col("_w0"), F.col("_h0"), F.col("_orient")
    small, large = F.least(w0, h0), F.greatest(w0, h0)
    staged = staged.select(
        "*",
        F.when(orient == "portrait", small).when(orient == "landscape", large).otherwise(w0).alias("_w"),
        F.when(orient == "portrait", large).when(orient == "landscape", small).otherwise(h0).alias("_h"),
    )
    w, h = F.col("_w"), F.col("_h")
    cw = w - F.col("_m_left") - F.col("_m_right")
    ch = h - F.col("_m_top") - F.col("_m_bottom")
    staged = staged.select("*", cw.alias("_cw"), ch.alias("_ch"))
    valid = F.coalesce(
        F.col("_lay_parsed") & w.isNotNull() & h.isNotNull() & (w > 0) & (h > 0) & (F.col("_cw") > 0) & (F.col("_ch") > 0),
        F.lit(False),
    )
    staged = staged.withColumn("_valid", valid)
    out = staged.select(
        *[c for c in df.columns],
        F.when(F.col("_lay_parsed") & (w > 0) & (h > 0), F.struct(w.alias("width"), h.alias("height"))).alias(f"{prefix}size"),
        F.when(F.col("_valid"), w).alias(f"{prefix}width"),
        F.when(F.col("_valid"), h).alias(f"{prefix}height"),
        F.when(F.col("_valid"), F.col("_m_left")).alias(f"{prefix}content_x"),
        F.when(F.col("_valid"), F.col("_m_top")).alias(f"{prefix}content_y"),
        F.when(F.col("_valid"), F.col("_cw")).alias(f"{prefix}content_width"),
        F.when(F.col("_valid"), F.col("_ch")).alias(f"{prefix}content_height"),
        F.col("_valid").alias(f"{prefix}valid"),
        F.col("_lay_parsed").alias(f"{prefix}parsed"),
    )
    return out


def with_page_size(df: DataFrame, layout_col: str = "layout") -> DataFrame:
    """Add page_width and page_height: the size that the layout names, whatever its margins, else Letter."""
    resolved = with_layout(df, layout_col, prefix="_pl_")
    return resolved.select(
        *df.columns,
        F.coalesce(F.col("_pl_size.width"), F.lit(LETTER[0])).alias("page_width"),
        F.coalesce(F.col("_pl_size.height"), F.lit(LETTER[1])).alias("page_height"),
    )


def set_page_layout(parts: DataFrame) -> DataFrame:
    """Page and content boxes of every distinct part row with a parsable layout."""
    resolved = with_layout(parts.filter(F.col("layout").isNotNull()))
    return resolved.filter(F.col("parsed")).select("out_doc_id", "part_index", *BOXES, "valid")


DIMENSION = T.StructType([T.StructField("value", T.DoubleType()), T.StructField("unit", T.StringType())])
UNITS = ("pt", "%")


def dimension_ok(dim: Column) -> Column:
    """A dimension is absent, or has a unit of 'pt' or '%'."""
    return dim.isNull() | F.coalesce(dim["unit"].isin(*UNITS), F.lit(False))


def to_points(dim: Column, side: Column) -> Column:
    return F.when(dim["unit"] == "%", dim["value"] / 100.0 * side).otherwise(dim["value"])


def watermark_box(action: Column, page_width: Column, page_height: Column) -> Column:
    """struct(x, y, width, height) of a watermark on a page.

    Width and height default to 100%; with no offsets the box is centred,
    and ``left``/``top`` win over ``right``/``bottom``.
    """
    w = F.coalesce(to_points(action["width"], page_width), page_width)
    h = F.coalesce(to_points(action["height"], page_height), page_height)
    left, right = to_points(action["left"], page_width), to_points(action["right"], page_width)
    top, bottom = to_points(action["top"], page_height), to_points(action["bottom"], page_height)
    x = F.coalesce(left, page_width - right - w, (page_width - w) / 2.0)
    y = F.coalesce(top, page_height - bottom - h, (page_height - h) / 2.0)
    return F.struct(x.alias("x"), y.alias("y"), w.alias("width"), h.alias("height"))
