"""Quality rules for documents, with a verdict on the host they came from.

Everything is a Spark SQL expression: each text is read once and turned into
a few counts inside its row; only those counts are grouped by host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Each host's rows are joined with its verdict in so many parts, as one host may hold a third of all documents.
HOST_PARTS = 64

SPACE = r"[\x20\x09-\x0D]+"


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words lying in a 3-word window that stands at two or more places of the text."""
    places = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(places, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeats(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(
            ordered,
            lambda s: bind(
                F.sort_array(
                    F.transform(
                        F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
                        lambda x: x["i"],
                    )
                ),
                covered,
            ),
        )

    count = bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), repeats(w)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) >= 4, count).otherwise(F.lit(0).cast("long"))


def text_counts(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words for a text (null: empty).

    Words are runs of characters other than ASCII white space. Windows of
    three words are compared by a 64-bit hash within one text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    return bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )


def host_verdicts(documents: DataFrame, host: str, failed: str, most: float = 0.5) -> DataFrame:
    """One row per host: n_documents, n_failed, failure_rate (shrunk) and host_rejected.

    The failure rates of all hosts give a beta prior by the method of
    moments; a host's rate is the mean of its posterior. A host with few
    documents therefore stays near the rate of the corpus, and only one that
    fails again and again is rejected (a shrunk rate over ``most``). Rows
    without a host get no verdict.
    """
    hosts = documents.where(F.col(host).isNotNull()).groupBy(host)
    hosts = hosts.agg(F.count("*").alias("n_documents"), F.sum(F.col(failed).cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_documents")
    moments = hosts.agg(F.avg(rate).alias("m"), F.var_pop(rate).alias("v"), F.avg(1 / F.col("n_documents")).alias("per"))
    noise = F.col("m") * (1 - F.col("m")) * F.col("per")
    spread = F.greatest(F.col("v") - noise, F.col("m") * (1 - F.col("m")) / 1000, F.lit(1e-9))
    weight = F.greatest(F.col("m") * (1 - F.col("m")) / spread - 1, F.lit(1.0))
    prior = moments.select((F.col("m") * weight).alias("_failures"), weight.alias("_weight"))
    shrunk = (F.col("n_failed") + F.col("_failures")) / (F.col("n_documents") + F.col("_weight"))
    rated = hosts.crossJoin(F.broadcast(prior)).withColumn("failure_rate", shrunk)
    return rated.select(host, "n_documents", "n_failed", "failure_rate", (F.col("failure_rate") > most).alias("host_rejected"))


def _rejected_hosts(documents: DataFrame, host: str, failed: str) -> DataFrame:
    """Rejected hosts as ``_host``, once for every ``_part`` of their rows."""
    rejected = host_verdicts(documents, host, failed).where("host_rejected")
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("_part")
    return rejected.select(F.col(host).alias("_host"), parts, "host_rejected")


def _part(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(HOST_PARTS)).cast("int")


def judge_documents(documents: DataFrame, keys: list[str], host: str = "source") -> DataFrame:
    """``keys`` of every document with its counts, ``base_failed`` and ``kept``.

    A document fails when it has under 50 words or when over half of its
    words repeat. It is kept when it passes and its host isn't rejected; a
    null host rejects nothing. The host column is read under a private name,
    so other columns may have any names.
    """
    counted = documents.select(*keys, F.col(host).alias("_host"), text_counts(F.col("text")).alias("_counts"))
    counted = counted.select(*keys, "_host", "_counts.*")
    few, repeated = F.col("n_words") < 50, F.col("n_repeat_words") * 100 > F.col("n_words") * 50
    counted = materialize(counted.withColumn("base_failed", few | repeated), "text-counts")
    rejected = _rejected_hosts(counted, "_host", "base_failed")
    judged = counted.withColumn("_part", _part(*keys)).join(rejected, ["_host", "_part"], "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_rejected").isNull()).drop("_host", "_part", "host_rejected")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the rules and whose host isn't rejected, with their columns unchanged."""
    counts = text_counts(F.col("text"))
    few, repeated = counts["n_words"] < 50, counts["n_repeat_words"] * 100 > counts["n_words"] * 50
    judged = materialize(documents.withColumn("_failed", few | repeated), "judged-documents")
    rejected = _rejected_hosts(judged, "source", "_failed")
    passed = judged.where(~F.col("_failed")).withColumns({"_host": F.col("source"), "_part": _part("doc_id")})
    return passed.join(rejected, ["_host", "_part"], "left_anti").select(*documents.columns)
