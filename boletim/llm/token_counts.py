"""Number of tokens of each text under a public tokenizer.

Texts are encoded in Arrow batches and only lengths come back. A text is
split before each single space that has no white space beside it: byte-level
pre-tokenizers always start a token there, so the parts' lengths add up to
the text's. Parts repeat often, so each task encodes a part once while it
remembers it; the others are encoded together, in calls balanced by bytes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from boletim.llm.arrow import map_texts

# Parts whose lengths a task remembers, and the longest such part.
REMEMBERED = 400_000
REMEMBERED_CHARS = 64

_SPACES = re.compile(r"\s\s")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def parts(text: str) -> list[str]:
    """``text`` without the spaces at which it can be split."""
    return _SAFE_SPACE.split(text) if _SPACES.search(text) else text.split(" ")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Counter:
    """Counts the tokens of texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.known: dict[str, int] = {}

    def _lengths(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def counts(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null text has none."""
        split = [parts(text or "") for text in texts]
        firsts = self._lengths([p[0] for p in split])  # no space stands before these
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*(p[1:] for p in split)) - self.known.keys())
        self.known.update(zip(fresh, self._lengths([f" {p}" for p in fresh]), strict=True))
        counts = [first + sum(map(self.known.__getitem__, p[1:])) for first, p in zip(firsts, split, strict=True)]
        for part in fresh:
            if len(part) > REMEMBERED_CHARS:
                del self.known[part]
        return counts


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), limit: int = 512) -> DataFrame:
    """``keep`` columns of every row with ``n_bytes`` (of the text in UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-level ``.json`` file that every
    executor can read. No special token is added, nothing is truncated, and
    special strings inside a text count as the file's defaults have it. Null
    and empty texts have 0 bytes and tokens; repeated rows stay repeated."""

    def make():
        counter = Counter(tokenizer)

        def work(texts: list[str | None]) -> list[pa.Array]:
            n = counter.counts(texts)
            return [
                pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                pa.array(n, pa.int64()),
                pa.array([x > limit for x in n], pa.bool_()),
            ]

        return work

    return map_texts(docs, text, keep, "n_bytes long, n_tokens long, over_limit boolean", make)
