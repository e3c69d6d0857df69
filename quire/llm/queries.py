"""Jobs over a folder of tables: each applies one operator to the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    centroid_clusters,
    content_fingerprint,
    host_quality,
    main_text,
    merkle_manifest,
    near_dedup,
    packing,
    prefix_bpe,
    repeated_text,
    shuffled_shards,
    token_records,
    toxicity,
    vector_dedup,
)


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document looks to a model that learnt from two thirds of the labels."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def deal_shards(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible shuffle of all documents into sixteen shards."""
    return shuffled_shards.shard_documents(read_table(spark, root, "documents"), 16)


def store_token_records(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids in binary record files, as read back from these files."""
    return token_records.tokenized_documents(spark, read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of each document and whether it is kept, given its own text and its host's record."""
    return host_quality.judge_documents(read_table(spark, root, "documents"), ["doc_id"])


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in full training sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"), 2048)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 in a hundred of their three-word shingles."""
    return near_dedup.linked_documents(read_table(spark, root, "documents"), 3, 85)


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page, without what surrounds it."""
    return main_text.page_texts(read_table(spark, root, "pages"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that stand elsewhere too."""
    return repeated_text.repeat_report(read_table(spark, root, "documents"), 400)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = prefix_bpe.read_ranks(spark, vocabulary("byte_bpe_multi_50k.tiktoken"))
    return prefix_bpe.encoded_documents(read_table(spark, root, "documents"), ranks)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    return vector_dedup.linked_vectors(read_table(spark, root, "embeddings"), 0.98)


def verify_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proofs of all documents, checked against texts of which about a third were put into lower case."""
    found = merkle_manifest.lower_case_some(F.col("text"))
    return merkle_manifest.verified_documents(read_table(spark, root, "documents"), found)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited text and with the next document."""
    return content_fingerprint.compared_documents(read_table(spark, root, "documents"))


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of all sound 64-component vectors after five rounds."""
    return centroid_clusters.clustered_vectors(read_table(spark, root, "embeddings"))
