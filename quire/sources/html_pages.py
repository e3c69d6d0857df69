"""HTML files to text pages.

Markup is taken apart with regular expressions inside each row, which
tolerates unclosed and mismatched tags: scripts, styles and comments go
first (even when a script holds ``</p>``), then every opening or closing
block tag (title, h1-h6, p, li, td, th) cuts the text, so a block ends at
the next block tag whether or not it was closed. Each piece loses its inner
tags, has entities decoded and white space collapsed, and becomes one line
if anything is left. Lines then page like plain text.
"""

from __future__ import annotations

import json
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import HTML_TYPE, utf8_text
from .files import with_media_type
from .text_pages import LINES_PER_PAGE, chunk_lines, explode_pages

BLOCK_TAGS = ("title", "h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "td", "th")
_BLOCK_TAG = r"(?i)<(/?)(title|h[1-6]|p|li|td|th)\b[^>]*>"
_DROPPED = r"(?is)<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)|<!--.*?(?:-->|\z)"
_CUT = "\u0001"
_TAGGED = "\u0002"

# Tags that stand inside words and sentences; all other tags part words.
_INLINE_TAG = r"(?i)</?(?:a|abbr|b|big|cite|code|del|dfn|em|font|i|ins|kbd|mark|q|s|samp|small|span|strong|sub|sup|tt|u|var)\b[^>]*>"

_REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
NAMED_CHARACTERS = {f"&{name};": chr(code) for name, code in name2codepoint.items()} | {"&apos;": "'", "&nbsp;": " "}
_AMPERSAND = r"&(?:amp|#0*38|#[xX]0*26);"


def strip_noise(html: Column) -> Column:
    return F.regexp_replace(html, _DROPPED, " ")


def decode_entities(text: Column) -> Column:
    """Named and numeric character references as characters; unknown ones stay.

    Ampersands go last, so that '&amp;lt;' becomes '&lt;'.
    """
    named = F.from_json(F.lit(json.dumps(NAMED_CHARACTERS)), "map<string,string>")

    def character(reference: Column) -> Column:
        hexadecimal = F.conv(F.regexp_extract(reference, "&#[xX]([0-9a-fA-F]+);", 1), 16, 10)
        code = F.coalesce(hexadecimal.try_cast("int"), F.regexp_extract(reference, "&#([0-9]+);", 1).try_cast("int"))
        sound = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        numeric = F.when(code == 0xA0, " ").when(sound, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        return F.coalesce(F.try_element_at(named, reference), numeric, reference)

    found = F.array_distinct(F.regexp_extract_all(text, F.lit(_REFERENCE), F.lit(0)))
    others = F.filter(found, lambda reference: ~reference.rlike(_AMPERSAND))
    decoded = F.aggregate(others, text, lambda done, reference: F.replace(done, reference, character(reference)))
    return F.when(text.contains("&"), F.regexp_replace(decoded, _AMPERSAND, "&")).otherwise(text)


def clean_inline(fragment: Column) -> Column:
    """Inner tags removed, entities decoded, white space collapsed, trimmed."""
    no_tags = F.regexp_replace(F.regexp_replace(fragment, _INLINE_TAG, ""), r"<[^>]*>", " ")
    return F.trim(F.regexp_replace(decode_entities(no_tags), r"\s+", " "))


def html_blocks(html: Column) -> Column:
    """Array of struct(tag, text) for every non-empty block or outside run, in order.

    ``tag`` is the block's tag name (lower case) or null for text outside blocks.
    """
    cleaned = strip_noise(html)
    marked = F.regexp_replace(cleaned, _BLOCK_TAG, _CUT + _TAGGED + "$1$2>")
    pieces = F.split(marked, _CUT, -1)
    parsed = F.transform(
        pieces,
        lambda p: F.struct(
            F.when(p.rlike("^" + _TAGGED + "[A-Za-z0-9]+>"), F.lower(F.regexp_extract(p, "^" + _TAGGED + "([A-Za-z0-9]+)>", 1))).alias("tag"),
            clean_inline(F.regexp_replace(p, "^" + _TAGGED + "/?[A-Za-z0-9]+>", "")).alias("text"),
        ),
    )
    return F.filter(parsed, lambda b: b["text"] != "")


def html_title(html: Column) -> Column:
    cleaned = strip_noise(html)
    raw = F.regexp_extract(cleaned, r"(?is)<title\b[^>]*>(.*?)(?=<(?:/?(?:title|h[1-6]|p|li|td|th)\b)|\z)", 1)
    return F.when(cleaned.rlike(r"(?i)<title\b"), clean_inline(raw))


def html_files(files: DataFrame) -> DataFrame:
    typed = with_media_type(files) if "media_type" not in files.columns else files
    return (
        typed.filter(F.col("media_type") == HTML_TYPE)
        .withColumn("html", utf8_text(F.col("content")))
        .filter(F.col("html").isNotNull())
    )


def html_to_pages(files: DataFrame, per_page: int = LINES_PER_PAGE, keep: list[str] | None = None) -> DataFrame:
    """Page rows (file_id, page_index, page_count, text, n_lines, title) of HTML files."""
    keep = keep or ["file_id"]
    src = html_files(files).select(
        *keep,
        F.transform(html_blocks(F.col("html")), lambda b: b["text"]).alias("_lines"),
        html_title(F.col("html")).alias("title"),
    )
    return explode_pages(src, chunk_lines(F.col("_lines"), per_page), keep + ["title"])
