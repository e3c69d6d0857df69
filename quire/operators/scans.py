"""Personal data on scanned pages, as the word boxes to black out.

A page's text is its recognised words in reading order. Searches run on that
text, so a match may span several words; every word that it touches goes
whole. Blanked texts are searched again until nothing matches any more.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import explode_rows
from ..functions.text import literal_pattern
from .extraction import chosen_words, words_text
from .redaction import BLOCK, MARK, blank_spans, let, match_spans, merge_spans, preset_marks

BOX = ["x", "y", "width", "height"]


def _whole_words(marks: Column, inside: Column) -> Column:
    """Marks widened to the words they touch. ``inside`` has a w for each character of a word and a space between words."""

    def widen(m: Column) -> Column:
        before = F.when(inside.substr(m["start"] + 1, F.lit(1)) == "w", F.regexp_extract(inside.substr(F.lit(1), m["start"]), r"w*\z", 0))
        after = F.when(inside.substr(m["end"], F.lit(1)) == "w", F.regexp_extract(inside.substr(m["end"] + 1, F.length(inside)), "^w*", 0))
        start = m["start"] - F.coalesce(F.length(before), F.lit(0))
        return F.struct(start.alias("start"), (m["end"] + F.coalesce(F.length(after), F.lit(0))).alias("end"))

    return merge_spans(F.transform(marks, widen))


def _found(text: Column, presets: Iterable[str] | None, literals: Iterable[str]) -> Column:
    plain = F.transform(preset_marks(text, presets), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    return F.concat(plain, *[match_spans(text, literal_pattern(literal, False)) for literal in literals])


def blacked_words(words: DataFrame, presets: Iterable[str] | None = None, literals: Iterable[str] = ()) -> DataFrame:
    """The words of each page's text in reading order, with ``black``: whether a search touches them.

    Returns file_id, page_index, position, word, x, y, width, height and
    black. Words that the page's text leaves out (blank ones, and those of
    engine runs that it passes over) are left out here too. ``presets`` are
    personal-data classes (all by default), ``literals`` texts sought without
    regard to case.
    """
    pages = chosen_words(words, BOX).withColumn("text", words_text(F.col("_c")))
    shape = F.transform("_c", lambda w: F.struct(w["line"].alias("line"), F.repeat(F.lit("w"), F.length(w["word"])).alias("word")))
    pages = pages.withColumn("inside", words_text(shape))

    def turn(state: Column, _: Column) -> Column:
        def add(marks: Column) -> Column:
            widened = _whole_words(marks, F.col("inside"))
            return F.struct(
                let(widened, lambda spans: blank_spans(state["text"], spans)).alias("text"),
                F.concat(state["spans"], widened).alias("spans"), (F.size(marks) == 0).alias("clean"),
            )

        return F.when(state["clean"], state).otherwise(let(_found(state["text"], presets, literals), add))

    # Each turn blanks a word at least.
    start = F.struct(F.col("text").alias("text"), F.array().cast(f"array<{MARK.simpleString()}>").alias("spans"), F.lit(False).alias("clean"))
    spans = F.aggregate(F.sequence(F.lit(0), F.size("_c")), start, turn)["spans"]
    pages = pages.select("file_id", "page_index", "_c", spans.alias("spans"))
    rows = explode_rows(pages, ["file_id", "page_index", "spans"], "_c", "w", position="position")
    before = Window.partitionBy("file_id", "page_index").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.size("spans") > 0, F.coalesce(F.sum(F.length("w.word") + 1).over(before), F.lit(0)))
    placed = rows.withColumn("start", start).withColumn("end", F.col("start") + F.length("w.word"))
    touched = F.exists("spans", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    return placed.select("file_id", "page_index", "position", "w.word", *[f"w.{c}" for c in BOX], F.coalesce(touched, F.lit(False)).alias("black"))


def blanked_word(word: Column, black: Column) -> Column:
    return F.when(black, F.repeat(F.lit(BLOCK), F.length(word))).otherwise(word)
