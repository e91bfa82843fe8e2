"""Texts as token ids of a byte-level BPE vocabulary, and back.

A text is split before each single space that has no white space beside it,
where byte-level pre-tokenizers always start a token. Parts repeat often, so
each task remembers the ids of short ones.

A part may hold a long run that nothing splits, such as encoded data or text
without spaces. It is halved until its pieces are short, these are encoded
together, and their ids are joined in pairs up to the whole run. At a join,
the tokens on both sides are encoded again as one window. It grows until its
first and last token are the ones that the two sides have there: an encoding
is right when every two neighbouring tokens are, so the tokens beyond the
window can stay.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from boletim.llm.arrow import map_texts
from boletim.llm.token_counts import parts

# Parts whose ids a task remembers, and the longest such part.
REMEMBERED = 400_000
REMEMBERED_CHARS = 64
# Longest run that is encoded in one piece, in bytes.
PIECE_BYTES = 4096
# Tokens of each side in the first window around a join.
WINDOW = 8

ID = np.dtype("<u4")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    task = TaskContext.get()
    os.environ["RAYON_NUM_THREADS"] = str(task.cpus() if task else 1)  # the cores that Spark gives a task
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.Array:
    """The bytes of the token with each id. The last entry is empty, for ids
    that the vocabulary lacks."""
    # Byte-level vocabularies write printable bytes as themselves and the others
    # as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    library = _tokenizer(path)
    tokens = [library.id_to_token(i) or "" for i in range(max(library.get_vocab().values()) + 1)]
    return pa.array([bytes(map(byte.get, t)) if byte.keys() >= set(t) else t.encode() for t in tokens] + [b""], pa.binary())


class Encoder:
    """Encodes texts with the tokenizer file at ``path``."""

    def __init__(self, path: str, piece_bytes: int = PIECE_BYTES):
        self.tokenizer = _tokenizer(path)
        self.merges = type(self.tokenizer)(self.tokenizer.model)  # encodes a run without splitting it
        self.piece_bytes = piece_bytes
        added = self.tokenizer.get_added_tokens_decoder()
        if any(t.single_word or t.lstrip or t.rstrip for t in added.values()):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        self.added = {t.content: i for i, t in added.items()}
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, four bytes each; a null text has none."""
        split = [parts(text or "") for text in texts]
        firsts = self._encode([p[0] for p in split])  # no space stands before these
        fresh = self._fresh(split)
        self.known.update(zip(fresh, self._encode([f" {p}" for p in fresh]), strict=True))
        ids = [first + b"".join(map(self.known.__getitem__, p[1:])) for first, p in zip(firsts, split, strict=True)]
        for part in fresh:
            if len(part) > REMEMBERED_CHARS:
                del self.known[part]
        return ids

    def _fresh(self, split: list[list[str]]) -> list[str]:
        """The parts whose ids are not remembered. A full memory keeps only
        those that are in use."""
        used = set().union(*(p[1:] for p in split))
        if len(self.known) > REMEMBERED:
            self.known = {p: self.known[p] for p in used & self.known.keys()}
        return list(used - self.known.keys())

    def _encode(self, pieces: list[str]) -> list[bytes]:
        short = [p if len(p) <= self.piece_bytes else "" for p in pieces]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(short, add_special_tokens=False)]
        return [np.array(ids if s or not p else self._long(p), ID).tobytes() for p, s, ids in zip(pieces, short, found, strict=True)]

    def _long(self, piece: str) -> list[int]:
        """Ids of a text in which runs may be long."""
        stretches = re.split("(" + "|".join(map(re.escape, self.added)) + ")", piece) if self.added else [piece]
        ids: list[int] = []
        for stretch in filter(None, stretches):
            if stretch in self.added:
                ids.append(self.added[stretch])
            else:
                for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(stretch):
                    ids += self.run(run)
        return ids

    def run(self, run: str) -> list[int]:
        """Ids of one run, given in the vocabulary's characters for bytes."""
        halvings = max(0, -(-len(run) // self.piece_bytes) - 1).bit_length()
        cuts = [len(run) * i >> halvings for i in range((1 << halvings) + 1)]
        found = self.merges.encode_batch_fast([run[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
        sides = [e.ids for e in found]
        while len(sides) > 1:
            sides = [self._join(a, b) for a, b in zip(sides[::2], sides[1::2])]
        return sides[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = WINDOW
        while True:
            old = left[-width:] + right[:width]
            new = self.merges.encode("".join(map(self.merges.id_to_token, old)), add_special_tokens=False).ids
            if (width >= len(left) or new[0] == old[0]) and (width >= len(right) or new[-1] == old[-1]):
                return left[:-width] + new + right[width:]
            width *= 2


def encode(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with ``ids``, the token ids of its text
    as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file that every
    executor can read. No special token is added and nothing is truncated;
    special strings inside a text become their token. Null and empty texts
    have no ids; repeated rows stay repeated; a kept column named ``ids`` is
    replaced."""

    def make():
        encoder = Encoder(tokenizer)
        return lambda texts: [pa.array(encoder.encode(texts), pa.binary())]

    return map_texts(docs, text, keep, "ids binary", make)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with ``text``, what its ``ids`` stand
    for, special tokens included. Null or no ids give an empty text."""

    def make():
        tokens = _token_bytes(tokenizer)

        def work(found: list[bytes | None]) -> list[pa.Array]:
            lists = [np.frombuffer(x or b"", ID) for x in found]
            ends = np.cumsum([0, *map(len, lists)])
            each = tokens.take(pa.array(np.minimum(np.concatenate(lists), len(tokens) - 1)))
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each), b"")
            try:
                return [joined.cast(pa.string())]
            except pa.ArrowInvalid:  # ids that no text has can give incomplete characters
                return [pa.array([x.decode(errors="replace") for x in joined.to_pylist()], pa.string())]

        return work

    return map_texts(encoded, ids, keep, "text string", make)
