"""Byte-level byte-pair encoding by the last token of every prefix, and decoding.

An encoding is right exactly when each pair of neighbouring tokens is: when
merging the bytes of the two gives the same two back. Every prefix of a word
has one right encoding, and so one last token; a table of these last tokens
holds the encodings of all prefixes. Appending bytes only adds entries, and
after an edit the entries before it stay.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .textarrays import column_bytes, in_steps, spans
from .tokens import PLAIN, PieceEncoder

#: Unicode white space, as the splitting pattern means it.
BLANK = r"\t-\r \x85\xa0  -     　"

#: Cuts a text into words, numbers, marks and white space, within which tokens are merged.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
)


class PrefixEncoder:
    """Encodes words by ``ranks``, which maps the bytes of each token to its id; lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, word: bytes) -> list[int]:
        """Merge neighbouring tokens, the lowest rank first, until none merge; for a token or two."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            found = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == len(self.ranks):
                break
            at = found.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand after ``before`` (-1: at the start of a word)."""
        known = self.pairs.get((before, token))
        if known is None:
            pair = [token] if before < 0 else [before, token]
            if len(self.pairs) > 1_000_000:
                self.pairs = {}
            known = self.pairs[before, token] = self.merge(b"".join(self.bytes[t] for t in pair)) == pair
        return known

    def extend(self, word: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last tokens of the first prefixes of ``word``, for all its prefixes."""
        for end in range(len(last) + 1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ranks.get(word[start:end])
                if token is not None and self.follows(last[start - 1] if start else -1, token):
                    last.append(token)
                    break
        return last

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens holds."""
        end, found = len(last), []
        while end:
            found.append(last[end - 1])
            end -= len(self.bytes[found[-1]])
        return found[::-1]

    def word(self, word: bytes) -> list[int]:
        """Token ids of one word. A word that is a token is that token, even one that merging can't reach."""
        whole = self.ranks.get(word)
        return [whole] if whole is not None else self.tokens(self.extend(word, []))

    def __call__(self, pieces: list[bytes]) -> list[list[int]]:
        found = []
        for piece in pieces:
            text = piece.decode()
            if PLAIN.fullmatch(text):
                found.append(self.word(piece))
            else:
                found.append([t for w in WORDS.findall(text) for t in self.word(w.encode())])
        return found


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The bytes of a rank file from any file system that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


@functools.lru_cache(maxsize=1)
def rank_encoder(ranks: bytes) -> tuple[PieceEncoder, np.ndarray, np.ndarray]:
    """An encoder for a rank file, and the bytes of all its tokens with their offsets."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    tokens = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        tokens[rank] = token
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
    return PieceEncoder(PrefixEncoder(table), len(tokens)), np.frombuffer(b"".join(tokens), np.uint8), offsets


def decode(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a run of ids, and the number of bytes before each id (one more than ids)."""
    lengths = offsets[ids.astype(np.int64) + 1] - offsets[ids]
    return data[spans(offsets[ids], lengths)], np.concatenate(([0], np.cumsum(lengths)))


def encoded_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every text and decode the ids again: doc_id, n_tokens, ids_sha256, decoded_sha256.

    A null text is an empty one. The digests are those of the ids as
    four-byte little-endian integers and of the decoded bytes.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, data, offsets = rank_encoder(shared.value)
        for batch in in_steps(batches, "text"):
            ids, before = encoder.texts(*column_bytes(batch.column("text")))
            ids = np.ascontiguousarray(ids, dtype="<u4")
            decoded, place = decode(ids, data, offsets)
            sha = lambda values, at: pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(at, at[1:])], pa.string())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(np.diff(before), pa.int64()),
                "ids_sha256": sha(ids, before),
                "decoded_sha256": sha(decoded, place[before]),
            })

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(digest, schema)
