"""Text and file helpers: media types, UTF-8 decoding, word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions used when a file carries no content type.
EXTENSION_TYPES = {
    "txt": "text/plain",
    "md": "text/markdown",
    "html": "text/html",
    "json": "application/json",
    "pdf": "application/pdf",
    "png": "image/png",
}

TEXT_TYPES = ("text/plain", "text/markdown")
HTML_TYPE = "text/html"
JSON_TYPE = "application/json"
BUILTIN_TYPES = TEXT_TYPES + (HTML_TYPE, JSON_TYPE)

WORD = r"\S+"


def media_type(content_type: Column, path: Column) -> Column:
    """content_type lower-cased, cut at ';' and trimmed; else from the path's extension."""
    declared = F.trim(F.substring_index(F.lower(content_type), ";", 1))
    ext = F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1))
    by_ext = F.create_map(*[x for k, v in EXTENSION_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.when(content_type.isNotNull(), declared).otherwise(F.try_element_at(by_ext, ext))


def utf8_text(content: Column) -> Column:
    """Content bytes as a string, or null when they are not valid UTF-8."""
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def normalise_newlines(text: Column) -> Column:
    return F.regexp_replace(text, "\r\n", "\n")


def word_count(text: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("int")


def literal_pattern(literal: str, case_sensitive: bool) -> str:
    """A Java regex matching ``literal`` exactly; letters and digits stay, all else is hex-escaped."""
    if not literal:
        raise ValueError("the search text must not be empty")
    body = "".join(ch if ch.isalnum() else "\\x{%x}" % ord(ch) for ch in literal)
    return body if case_sensitive else "(?iu)" + body


def is_json_object(text: Column) -> Column:
    """Whether a text is a JSON object that parses to its end. Repeated keys are allowed; the last one counts."""
    bad = "_unparsed"
    parsed = F.from_json(text, f"{bad} string", {"columnNameOfCorruptRecord": bad})
    return F.coalesce(parsed.isNotNull() & parsed[bad].isNull(), F.lit(False))


def variant_string(value: Column) -> Column:
    """The text of a variant that holds a string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
