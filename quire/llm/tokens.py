"""Token ids of whole Arrow batches of texts, each distinct piece encoded once.

Byte-pair tokenizers first split a text into words and marks and merge only
inside these. A text can therefore be cut, before any encoding, at places
where every such splitting pattern cuts too; the ids of the pieces, put
together, are those of the text. Natural text repeats its pieces, so a task
encodes far fewer of them than the text holds.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from .textarrays import binary_array, spans

#: Bytes of pieces and their ids that a worker remembers, about, each piece with PIECE_COST besides its own bytes.
#: Beyond, it forgets the pieces that it met in one step only, and then the rarest.
REMEMBERED, PIECE_COST = 64 << 20, 130

#: End-of-document id that follows every document's ids.
END_ID = 0


#: ASCII letters and digits, and ASCII punctuation.
ALNUM, MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
MARK[0x21:0x7F] = ~ALNUM[0x21:0x7F]


def piece_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the pieces of all texts, and the number of pieces before each text.

    Cuts lie before a space or line feed that follows a visible character,
    between a letter or digit and a punctuation mark, and between a single
    line feed and a letter or digit. Characters whose class isn't plain from
    their bytes stay joined to their neighbours.
    """
    letter = ALNUM[data]
    latin = (data[1:] >= 0x80) & (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter[1:] |= latin
    first = ALNUM[data]
    first[:-1] |= latin
    solid = letter | MARK[data]
    # The last byte of other letters of two, three or four bytes. White space beyond ASCII begins with C2, E1, E2 or E3.
    solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC4) & (data[:-1] <= 0xDF)
    solid[2:] |= (data[2:] >= 0x80) & (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    line = data == 0x0A
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (solid[:-1] & ((data[1:] == 0x20) | line[1:])) | (letter[:-1] & MARK[data[1:]])
    cut[2:-1] |= solid[:-2] & line[1:-1] & first[2:]
    cut[offsets] = True
    cut[len(data)] = True
    places = np.flatnonzero(cut)
    return places, np.searchsorted(places, offsets)


class PieceEncoder:
    """Encodes texts by their distinct pieces; ``encode`` maps a list of pieces to a list of id lists.

    ``width`` is the NumPy type that holds any id of the vocabulary.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], size: int, remembered: int = REMEMBERED) -> None:
        self.encode, self.remembered = encode, remembered
        self.width = "<u2" if size <= 1 << 16 else "<u4"
        self.known: dict[bytes, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.steps, self.costs = np.empty(0, np.int32), np.empty(0, np.int64)

    def forget(self) -> None:
        """Keep what was met in several steps, at most half of what may be remembered."""
        often = np.flatnonzero(self.steps > 1)
        often = often[np.argsort(-self.steps[often], kind="stable")]
        often = np.sort(often[np.cumsum(self.costs[often]) <= self.remembered // 2])
        names = list(self.known)
        self.known = {names[k]: i for i, k in enumerate(often.tolist())}
        lengths = np.diff(self.starts)[often]
        self.ids = self.ids[spans(self.starts[often], lengths)]
        self.starts = np.concatenate(([0], np.cumsum(lengths)))
        self.steps, self.costs = np.ones(len(often), np.int32), self.costs[often]

    def learn(self, pieces: list[bytes]) -> np.ndarray:
        """The place of each piece in what is known, after encoding those that are new."""
        if self.costs.sum() > self.remembered:
            self.forget()
        if new := [p for p in pieces if p not in self.known]:
            found = self.encode(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
            self.ids = np.concatenate((self.ids, flat))
            self.steps = np.concatenate((self.steps, np.zeros(len(new), np.int32)))
            costs = np.fromiter(map(len, new), np.int64, len(new)) + 4 * lengths + PIECE_COST
            self.costs = np.concatenate((self.costs, costs))
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        self.steps[at] += 1
        return at

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the number of ids before each text (one more than texts)."""
        places, before = piece_offsets(data, offsets)
        if len(places) < 2:
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        distinct = binary_array(data, places).dictionary_encode()
        at = self.learn(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        lengths = self.starts[at + 1] - self.starts[at]
        ids = self.ids[spans(self.starts[at], lengths)]
        return ids, np.concatenate(([0], np.cumsum(lengths)))[before]


def with_end(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with the end-of-document id after each text, and their offsets."""
    return np.insert(ids, offsets[1:], END_ID), offsets + np.arange(len(offsets))


#: Pieces of one word, which the library would not cut again: a line feed, punctuation, or Latin letters after a space or none.
PLAIN = re.compile("\n|[!-/:-@\\[-`{-~]+| ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write a printable byte as itself, and the others as characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {byte: 256 + k for k, byte in enumerate(others)}


class LibraryWords:
    """Ids of distinct pieces from a byte-level vocabulary of the tokenizers library.

    The library's full pipeline costs far more than its merging. A plain
    piece is one word, which the library merges directly; all other pieces
    go through the whole pipeline. Probes at the start show whether the
    vocabulary keeps white space and lower-cases words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, byte_letters()
        self.lowers = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("A") == "a"
        self.spaced = [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str("\n a")] == ["\u010a", "\u0120a"]

    def __call__(self, pieces: list[bytes]) -> list[list[int]]:
        found, rest = [], []
        letters, merge = self.letters, self.model.tokenize
        for k, piece in enumerate(pieces):
            text = piece.decode()
            if PLAIN.fullmatch(text):
                if self.lowers:
                    text = text.lower()
                word = text if self.spaced else text.strip()
                if word[:1] == " " and word.isascii():
                    word = "\u0120" + word[1:]
                elif not word.isascii() or word == "\n":
                    word = word.encode().decode("latin-1").translate(letters)
                found.append([t.id for t in merge(word)] if word else [])
            else:
                found.append([])
                rest.append((k, text))
        for i in range(0, len(rest), 1024):
            part = rest[i : i + 1024]
            encoded = self.tokenizer.encode_batch_fast([text for _, text in part], add_special_tokens=False)
            for (k, _), e in zip(part, encoded):
                found[k] = e.ids
        return found


@functools.lru_cache(maxsize=2)
def library_encoder(path: str) -> PieceEncoder:
    """An encoder for a vocabulary file of the tokenizers library, kept by the worker process.

    Strings of special tokens in a text are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return PieceEncoder(LibraryWords(tokenizer), tokenizer.get_vocab_size())
