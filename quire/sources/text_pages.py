"""Plain text and Markdown files to page rows.

Text breaks at form feeds into sections, each section into lines (empty
lines kept), and every ``lines_per_page`` lines of a section make a page;
an empty section is one empty page. Pages are cut with array functions
inside each file's row, so pagination adds no shuffle and page order and
page counts are known without a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import TEXT_TYPES, normalise_newlines, utf8_text
from ..functions.arrays import explode_rows
from .files import with_media_type

FORM_FEED = "\x0c"
LINES_PER_PAGE = 5


def chunk_lines(lines: Column, per_page: int = LINES_PER_PAGE) -> Column:
    """Array of pages (each an array of at most ``per_page`` lines); at least one page.

    ``lines`` is bound once (as the single element of an array) so that the
    per-page slices read a lambda variable instead of recomputing it.
    """

    def cut(ls: Column) -> Column:
        n_pages = F.greatest(F.ceil(F.size(ls) / F.lit(per_page)).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(0), n_pages - 1), lambda p: F.slice(ls, p * per_page + 1, per_page))

    return F.flatten(F.transform(F.array(lines), cut))


def text_to_pages(text: Column, per_page: int = LINES_PER_PAGE) -> Column:
    """All pages of a text: sections at form feeds, then chunks of lines."""
    sections = F.split(normalise_newlines(text), FORM_FEED, -1)
    section_lines = F.transform(sections, lambda s: F.split(s, "\n", -1))
    return F.flatten(F.transform(section_lines, lambda lines: chunk_lines(lines, per_page)))


def with_page_count(pages: str) -> Column:
    """Each page of the array column ``pages`` paired with the page count, as struct(page, page_count).

    The count travels through the generator with every page, so a later
    filter on page_count stays above the generator; computed beside it, the
    filter would be pushed below the generator with the whole page
    expression copied into it.
    """
    return F.transform(pages, lambda p: F.struct(p.alias("page"), F.size(F.col(pages)).alias("page_count")))


def explode_pages(df: DataFrame, pages: Column, keep: list[str]) -> DataFrame:
    """One row per page with page_index, page_count, text and n_lines."""
    staged = df.select(*keep, pages.alias("_pages"))
    return explode_rows(staged, keep, with_page_count("_pages"), "_p", position="page_index").select(
        *keep,
        F.col("page_index").cast("int").alias("page_index"),
        F.col("_p.page_count").cast("int").alias("page_count"),
        F.array_join("_p.page", "\n").alias("text"),
        F.size("_p.page").cast("int").alias("n_lines"),
    )


def text_files(files: DataFrame) -> DataFrame:
    """Text and Markdown files whose bytes are present and valid UTF-8, with ``text``."""
    typed = with_media_type(files) if "media_type" not in files.columns else files
    return typed.filter(F.col("media_type").isin(*TEXT_TYPES) & (F.octet_length("content") > 0)).withColumn(
        "text", utf8_text(F.col("content"))
    ).filter(F.col("text").isNotNull())


def paginate_text(files: DataFrame, per_page: int = LINES_PER_PAGE, keep: list[str] | None = None) -> DataFrame:
    """Page rows (file_id, page_index, page_count, text, n_lines) of text and Markdown files."""
    keep = keep or ["file_id"]
    return explode_pages(text_files(files), text_to_pages(F.col("text"), per_page), keep)
