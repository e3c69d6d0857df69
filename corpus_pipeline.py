"""From raw documents to packed training sequences, in five stages.

Each stage gets what its predecessor kept, as a written table, and all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import host_quality, near_dedup, packing, repeated_text, toxicity
from quire.llm.queries import vocabulary
from quire.session import materialize
from quire.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop short and repetitive documents, and those of hosts that mostly send such."""
    return host_quality.keep_good_documents(docs)


def toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that look toxic to a model fitted on the labelled ones among all documents."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of documents that share 80 in a hundred of their five-word shingles."""
    return near_dedup.keep_one_of_each(docs, 5, 80)


def repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out of the texts what stands in more than one place.

    Passages of over fifty words have 200 bytes or more, but for runs of a very short word.
    """
    return repeated_text.drop_repeats(docs, 200)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every piece of every document, with its token ids, its place in sequences of 2048 tokens."""
    return packing.packed_documents(docs, vocabulary("word_bpe_49k.json"), 2048, keep_ids=True)


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxic),
    ("near-duplicate documents", near_copies),
    ("repeated passages", repeats),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``, each to the written result of the one before."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
