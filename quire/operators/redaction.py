"""Redaction: find marks on page text, merge them, and blank what they cover.

Marks are half-open code-point spans ``[start, end)`` into a page's text, so
they never cross pages. Matches are found with ``regexp_extract_all`` and
their offsets recovered from ``split`` on the same pattern (both walk the
text with the same leftmost, non-overlapping search), all inside the page's
row: finding and applying marks adds no shuffle, and several patterns run
in one projection.

Applying replaces each covered character except LF with U+2588, so the text
keeps its length and line structure and offsets derived from it stay valid.
A mark never stores the text it matched.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.arrays import explode_rows
from ..functions.patterns import HELD_STRINGS, PRESETS, preset_pattern
from ..functions.text import literal_pattern

BLOCK = "█"
MARK = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
LABELLED_MARK = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)


def _empty(schema: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(schema))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (higher-order lambdas re-evaluate outer expressions)."""
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


#: Items folded at once. Appending copies a list, so long lists are built from pieces of this length.
FOLDED = 256


def fold_list(items: Column, carried: Column, step, made: T.DataType) -> Column:
    """Walk over ``items`` with a carried value; return a struct of the last one and ``made``, all that was made on the way in pieces.

    ``step(carried, made, item)`` returns both anew, ``made`` with at most one
    item appended. Time grows in proportion to the items.
    """
    count = F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(FOLDED))
    parts = F.transform(count, lambda k: F.slice(items, k + 1, FOLDED))

    def inner(state: Column, item: Column) -> Column:
        now, found = step(state["carried"], state["made"], item)
        return F.struct(now.alias("carried"), found.alias("made"))

    def outer(state: Column, part: Column) -> Column:
        folded = F.aggregate(part, F.struct(state["carried"].alias("carried"), _empty(made).alias("made")), inner)
        return let(folded, lambda f: F.struct(f["carried"].alias("carried"), F.array_append(state["made"], f["made"]).alias("made")))

    return F.aggregate(parts, F.struct(carried.alias("carried"), _empty(T.ArrayType(made)).alias("made")), outer)


def match_spans(text: Column, pattern, label: str | None = None) -> Column:
    """Array of struct(start, end[, label]) for each leftmost non-overlapping match.

    ``pattern`` is a Java regex string or a Column holding one. The pieces
    between matches and the matches are zipped once, so the walk that turns
    their lengths into offsets reads only lambda variables.
    """
    pat = pattern if isinstance(pattern, Column) else F.lit(pattern)
    schema = LABELLED_MARK if label is not None else MARK

    def step(position: Column, marks: Column, z: Column) -> tuple[Column, Column]:
        begin = position + F.length(z["p"])
        finish = begin + F.length(z["m"])
        fields = [begin.cast("int").alias("start"), finish.cast("int").alias("end")]
        if label is not None:
            fields.append(F.lit(label).alias("label"))
        return finish, F.array_append(marks, F.struct(*fields))

    def spans(matches: Column) -> Column:
        # The second scan (split) runs only on texts where the first found a match.
        zipped = F.filter(F.arrays_zip(F.split(text, pat, -1).alias("p"), matches.alias("m")), lambda z: z["m"].isNotNull())
        found = let(zipped, lambda pieces: F.flatten(fold_list(pieces, F.lit(0), step, schema)["made"]))
        return F.when(F.size(matches) == 0, _empty(schema)).otherwise(found)

    found = let(F.regexp_extract_all(text, pat, 0), spans)
    return F.when(text.isNull(), F.lit(None).cast(T.ArrayType(schema))).otherwise(found)


def window_marks(marks: Column, start: int | None = None, limit: int | None = None) -> Column:
    """Keep matches ``start .. start+limit-1`` of the page (both optional)."""
    if start is None and limit is None:
        return marks
    first = int(start or 0)
    if first < 0 or (limit is not None and limit < 0):
        raise ValueError("start and limit must not be negative")
    length = F.size(marks) if limit is None else F.lit(int(limit))
    return F.slice(marks, first + 1, length)


def check_pattern(pattern: str) -> str:
    """Reject patterns that are empty or can match the empty string, before any job runs."""
    if not pattern:
        raise ValueError("the pattern must not be empty")
    import regex

    try:
        compiled = regex.compile(pattern.replace("(?iu)", "(?i)"), regex.V0)
    except regex.error:
        return pattern
    if compiled.fullmatch("") is not None or compiled.search("") is not None:
        raise ValueError(f"pattern {pattern!r} matches the empty string")
    return pattern


def regex_marks(text: Column, pattern: str, start: int | None = None, limit: int | None = None) -> Column:
    """Marks of a regular expression; a match of no characters (as of a look-ahead) fails the job."""

    def checked(marks: Column) -> Column:
        empty = F.exists(marks, lambda m: m["start"] == m["end"])
        return F.when(empty, F.raise_error(F.lit(f"pattern {pattern!r} matches without any character"))).otherwise(marks)

    return window_marks(let(match_spans(text, check_pattern(pattern)), checked), start, limit)


def text_marks(
    text: Column, literal: str, case_sensitive: bool = False, start: int | None = None, limit: int | None = None
) -> Column:
    return window_marks(match_spans(text, literal_pattern(literal, case_sensitive)), start, limit)


def may_match(text: Column, preset: str) -> Column:
    """Whether a text holds a string that every match of the preset needs; far cheaper than a search for matches."""
    held = [F.contains(text, F.lit(s)) for s in HELD_STRINGS.get(preset, ())]
    return reduce(or_, held) if held else F.lit(True)


def preset_marks(text: Column, presets: Iterable[str] | None = None) -> Column:
    """Marks of several presets in one array of struct(start, end, label=preset)."""
    names = list(presets) if presets is not None else list(PRESETS)
    none = _empty(LABELLED_MARK)
    arrays = [F.when(~may_match(text, n), none).otherwise(match_spans(text, preset_pattern(n), label=n)) for n in names]
    return F.concat(*arrays) if len(arrays) > 1 else arrays[0]


def lasting_marks(text: Column, presets: Iterable[str] | None = None) -> Column:
    """Marks of several presets after whose blanking none of them matches any more.

    Blanking can uncover a match: the digits behind an address become a
    number of their own once the address is gone. Marked texts are therefore
    searched again until nothing is found; each turn blanks a character at
    least, so a text has at most as many turns as characters.
    """
    names = list(presets) if presets is not None else list(PRESETS)

    def turn(state, _):
        def add(found):
            return F.struct(
                blank_spans(state["text"], merge_spans(found)).alias("text"),
                F.concat(state["marks"], found).alias("marks"),
                (F.size(found) == 0).alias("clean"),
            )

        return F.when(state["clean"], state).otherwise(let(preset_marks(state["text"], names), add))

    def repeat(first):
        def search(blanked):
            start = F.struct(blanked.alias("text"), first.alias("marks"), F.lit(False).alias("clean"))
            turns = F.sequence(F.lit(0), F.length(text))
            return F.when(any_preset_match(blanked, names), F.aggregate(turns, start, turn)["marks"]).otherwise(first)

        return F.when(F.size(first) == 0, first).otherwise(let(blank_spans(text, merge_spans(first)), search))

    return let(preset_marks(text, names), repeat)


def merge_spans(marks: Column) -> Column:
    """Sort spans and merge those that overlap or touch; result is struct(start, end)."""
    plain = F.transform(marks, lambda m: F.struct(m["start"].cast("int").alias("start"), m["end"].cast("int").alias("end")))

    def step(open_span: Column, closed: Column, m: Column) -> tuple[Column, Column]:
        joins = F.coalesce(m["start"] <= open_span["end"], F.lit(False))
        grown = F.struct(open_span["start"].alias("start"), F.greatest(open_span["end"], m["end"]).alias("end"))
        return F.when(joins, grown).otherwise(m), F.when(joins | open_span.isNull(), closed).otherwise(F.array_append(closed, open_span))

    def merged(ordered: Column) -> Column:
        folded = fold_list(ordered, F.lit(None).cast(MARK), step, MARK)
        return let(folded, lambda f: F.filter(F.concat(F.flatten(f["made"]), F.array(f["carried"])), lambda m: m.isNotNull()))

    return F.coalesce(let(F.array_sort(plain), merged), _empty(MARK))


#: Four bytes a character, so that a cut doesn't have to count characters from the start of the text.
WIDE = "UTF-32"


def _cut(wide: Column, start: Column, end: Column) -> Column:
    return F.decode(F.substring(wide, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4), WIDE)


def blank_spans(text: Column, spans: Column) -> Column:
    """Text with every character of the (merged, sorted) spans except LF replaced by U+2588."""

    def blanked(both: Column) -> Column:
        wide, own = both["wide"], both["spans"]

        def piece(m: Column, i: Column) -> Column:
            before = F.when(i > 0, F.try_element_at(own, i)["end"]).otherwise(0)
            return F.concat(_cut(wide, before, m["start"]), F.regexp_replace(_cut(wide, m["start"], m["end"]), "[^\n]", BLOCK))

        last = F.coalesce(F.try_element_at(own, F.lit(-1))["end"], F.lit(0))
        tail = F.decode(F.substring(wide, last * 4 + 1, F.octet_length(wide)), WIDE)
        return F.concat(F.array_join(F.transform(own, piece), ""), tail)

    # Bound once: inside the lambdas above an expression would be computed again for every span.
    return F.when(text.isNull(), text).otherwise(let(F.struct(F.encode(text, WIDE).alias("wide"), spans.alias("spans")), blanked))


def covered_chars(text: Column, spans: Column) -> Column:
    """Characters that blanking replaces: span lengths minus the line feeds inside them."""

    def counted(wide: Column) -> Column:
        return F.aggregate(
            spans,
            F.lit(0),
            lambda acc, m: acc + (m["end"] - m["start"]) - F.regexp_count(_cut(wide, m["start"], m["end"]), F.lit("\n")),
        )

    return let(F.encode(text, WIDE), counted).cast("int")


def apply_marks(pages: DataFrame, marks_col: str = "marks", text_col: str = "text") -> DataFrame:
    """Merge each page's marks, blank the text, and drop the marks.

    Adds ``spans`` (merged span count) and ``covered`` (characters replaced);
    marks outside the text are clipped to it.
    """
    text = F.col(text_col)

    def clip(length: Column) -> Column:
        bounds = lambda m: F.struct(F.greatest(m["start"], F.lit(0)).alias("start"), F.least(m["end"], length).alias("end"))
        return F.filter(F.transform(F.col(marks_col), bounds), lambda m: m["end"] > m["start"])

    clipped = let(F.length(text), clip)
    merged = pages.withColumn("_spans", merge_spans(F.coalesce(clipped, _empty(MARK))))
    return (
        merged.withColumn("spans", F.size("_spans").cast("int"))
        .withColumn("covered", covered_chars(text, F.col("_spans")))
        .withColumn(text_col, blank_spans(text, F.col("_spans")))
        .drop("_spans", marks_col)
    )


def count_matches(text: Column, presets: Iterable[str]) -> Column:
    """Total matches of the given presets in a text."""
    total = F.lit(0)
    for name in presets:
        total = total + F.coalesce(F.when(may_match(text, name), F.regexp_count(text, F.lit(preset_pattern(name)))), F.lit(0))
    return total.cast("long")


def any_preset_match(text: Column, presets: Iterable[str]) -> Column:
    """Whether any of the presets matches somewhere in a text."""
    found = [may_match(text, n) & F.regexp_like(text, F.lit(preset_pattern(n))) for n in presets]
    return F.coalesce(reduce(or_, found), F.lit(False))


def explode_marks(pages: DataFrame, keys: list[str], marks_col: str = "marks") -> DataFrame:
    """One row per mark: keys, start, end (and label when present)."""
    exploded = explode_rows(pages, keys, marks_col, "_m")
    fields = exploded.schema["_m"].dataType.fieldNames()
    return exploded.select(*keys, *[F.col(f"_m.{f}").alias(f) for f in fields])


def annotation_matches(annotations: DataFrame, presets: Iterable[str], text_col: str = "text") -> DataFrame:
    """Annotations whose text matches any preset, with the match count."""
    names = list(presets)
    counted = annotations.withColumn("matches", count_matches(F.col(text_col), names).cast("int"))
    return counted.filter(F.col(text_col).isNotNull() & (F.col("matches") > 0))
