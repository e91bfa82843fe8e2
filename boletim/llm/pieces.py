"""Encoding into the pieces of a public vocabulary with seeded merge-dropout,
and lossless decoding.

Byte-pair encoding joins the best-ranked neighbouring pieces until no pair is
left to join. Here each word has an agenda of possible merges by rank, and a
merge is skipped when a keyed hash says so, so that each occurrence of a word
has a segmentation of its own: a model trained on them sees all words in parts
too. The hash depends on a seed, the text's key, the word's position and the
merge's turn, so reruns agree on any cluster. With a dropout of 0 the result is
the vocabulary's usual encoding.

An occurrence's segmentation follows from the turns at which its merges are
skipped, and most occurrences of a word skip none or one. So these turns are
drawn first, and a word is encoded once for all occurrences that drew the same.
Words that occur once among the texts at hand are encoded just as they drew.

The agendas of many words are worked off side by side: they are the rows of a
matrix of ranks, and each step does the best merge of every word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.arrow import map_texts

# Segmentations that a task remembers, and the longest word that has some.
REMEMBERED = 300_000
REMEMBERED_CHARS = 48
# Words up to so many characters are encoded side by side. Longer ones are first
# split where no piece could reach across.
LONGEST = 1024
# Characters in one matrix of words.
CELLS = 1 << 21

# No piece holds a space behind another character, so merges stay inside a
# run of spaces with the word behind it.
_SEGMENT = re.compile(r" +[^ ]*")
# Characters that are no piece have numbers from here on.
_OTHER = 1 << 21
_NEVER = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """Pieces of a vocabulary, with a space for its word mark: the number of
    each single character, all pairs that can merge (sorted, as left times
    2**22 plus right) with the rank (less is sooner) and the number of what
    they give, the neighbouring characters inside pieces (sorted, as left times
    2**21 plus right), the number of byte 0, and each piece's bytes."""

    characters: np.ndarray = field(repr=False)
    pairs: np.ndarray = field(repr=False)
    ranks: np.ndarray = field(repr=False)
    merged: np.ndarray = field(repr=False)
    inside: np.ndarray = field(repr=False)
    first_byte: int
    texts: list[bytes] = field(repr=False)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece BPE ``.model`` file with byte
    fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids, texts, first_byte = {}, [], -1
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            first_byte = i if piece == "<0x00>" else first_byte
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            ids[piece.replace("▁", " ")] = i
            texts.append(piece.replace("▁", " ").encode())
    characters = np.arange(_OTHER, _OTHER + 0x110000, dtype=np.int64)
    characters[:128] = np.arange(first_byte, first_byte + 128)
    for piece, i in ids.items():
        if len(piece) == 1:
            characters[ord(piece)] = i
    order = {piece: rank for rank, piece in enumerate(sorted(ids, key=lambda p: -model.get_score(ids[p])))}
    joins = sorted(
        (ids[piece[:cut]] << 22 | ids[piece[cut:]], order[piece], i)
        for piece, i in ids.items()
        for cut in range(1, len(piece))
        if piece[:cut] in ids and piece[cut:] in ids
    )
    pairs, ranks, merged = np.array(joins, np.int64).reshape(-1, 3).T
    inside = np.array(sorted({ord(a) << 21 | ord(b) for piece in ids for a, b in pairwise(piece)}), np.int64)
    return Vocabulary(characters, pairs.copy(), ranks.astype(np.int32), merged.copy(), inside, first_byte, texts)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _mixed(draw: np.ndarray) -> np.ndarray:
    draw = (draw ^ (draw >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    draw = (draw ^ (draw >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return draw ^ (draw >> np.uint64(33))


def _merge(words: Vocabulary, symbols: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words in the rows of ``symbols`` with their agendas worked off, and
    how many turns each took. ``skipped`` tells for each row and turn whether
    the best merge is skipped. Places that were joined to the piece on their
    left become -1."""
    n, width = symbols.shape
    # The last column stands for "no neighbour" on either side.
    symbols = np.concatenate((symbols, np.full((n, 1), -1)), axis=1)

    def offers(row: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining the symbols at two places."""
        a, b = symbols[row, left], symbols[row, right]
        pair = np.where((a < 0) | (b < 0), -1, a << 22 | b)
        at = np.minimum(np.searchsorted(words.pairs, pair), len(words.pairs) - 1)
        rank = np.where(words.pairs[at] == pair, words.ranks[at], _NEVER)
        return rank, words.merged[at]

    row, left = (x.ravel() for x in np.indices((n, width)))
    rank, result = (x.reshape(n, width) for x in offers(row, left, left + 1))
    rank = np.concatenate((rank, np.full((n, 1), _NEVER, np.int32)), axis=1)
    result = np.concatenate((result, np.zeros((n, 1), np.int64)), axis=1)
    after = np.tile(np.append(np.arange(1, width + 1), width), (n, 1))
    before = np.tile(np.append(np.arange(-1, width - 1), width), (n, 1))
    before[:, 0] = width
    active, turns = np.arange(n), np.zeros(n, np.int64)
    for turn in count():
        if not len(active):
            return symbols[:, :width], turns
        left = rank[active].argmin(1)
        found = rank[active, left] != _NEVER
        active, left = active[found], left[found]
        turns[active] += 1
        skip = skipped[active, turn]
        rank[active[skip], left[skip]] = _NEVER
        row, left = active[~skip], left[~skip]
        right = after[row, left]
        beyond = after[row, right]
        symbols[row, left] = result[row, left]
        symbols[row, right] = -1
        rank[row, right] = _NEVER
        after[row, left] = beyond
        before[row, beyond] = np.where(beyond < width, left, width)
        rank[row, left], result[row, left] = offers(row, left, beyond)
        ahead = before[row, left]
        rank[row, ahead], result[row, ahead] = offers(row, ahead, left)


def _merge_long(words: Vocabulary, symbols: np.ndarray, skipped: set[int]) -> tuple[np.ndarray, int]:
    """What :func:`_merge` does, for one word of any length: its agenda is a
    heap, so the time for a merge hardly grows with the word."""
    symbol = symbols.tolist()
    size = len(symbol)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))

    def offers(left: np.ndarray, pair: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        at = np.minimum(np.searchsorted(words.pairs, pair), len(words.pairs) - 1)
        good = words.pairs[at] == pair
        at, pair = at[good], pair[good]
        return list(zip(words.ranks[at].tolist(), left[good].tolist(), (pair >> 22).tolist(), (pair & 0x3FFFFF).tolist(), words.merged[at].tolist(), strict=True))

    agenda = offers(np.arange(size - 1), symbols[:-1] << 22 | symbols[1:])
    heapify(agenda)
    turn = 0
    while agenda:
        _, left, a, b, result = heappop(agenda)
        right = after[left]
        if symbol[left] != a or right == size or symbol[right] != b:
            continue  # one of the two has been joined to another piece
        turn += 1
        if turn - 1 in skipped:
            continue
        symbol[left], symbol[right] = result, -1
        after[left] = beyond = after[right]
        if beyond < size:
            before[beyond] = left
        places = [p for p in (before[left], left) if p >= 0 and after[p] < size]
        for offer in offers(np.array(places, np.int64), np.array([symbol[p] << 22 | symbol[after[p]] for p in places], np.int64)):
            heappush(agenda, offer)
    return np.array(symbol, np.int64), turn


def _gather(ids: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The ids of the chosen words in a row, from those of all words."""
    size = sizes[chosen]
    shift = (np.cumsum(sizes) - sizes)[chosen] - (np.cumsum(size) - size)
    return ids[np.repeat(shift, size) + np.arange(size.sum())]


class Encoder:
    """Encodes texts, with merges skipped at random by ``seed``."""

    def __init__(self, path: str, dropout: float = 0.0, seed: int = 0):
        if not 0 <= dropout < 1:
            raise ValueError("dropout is from 0 to below 1")
        self.words = vocabulary(path)
        self.dropout, self.seed = dropout, seed
        self._forget()

    def _forget(self) -> None:
        """Segmentations have numbers. For each there are the word, its skipped
        turns, the ids and the number of turns; ``first`` has a word's usual
        one, ``next`` the one that skips a further turn of another."""
        self.made: list[tuple[str, tuple[int, ...]]] = []
        self.ids = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int64)
        self.turns = np.zeros(0, np.int64)
        self.first: dict[str, int] = {}
        self.next: dict[int, int] = {}

    def _add(self, made: list[tuple[str, tuple[int, ...]]]) -> range:
        """Numbers of new segmentations."""
        skips = [x for _, x in made]
        owner = np.repeat(np.arange(len(made)), np.fromiter(map(len, skips), np.int64, len(skips)))
        ids, sizes, turns = self._encode_words([w for w, _ in made], owner, np.fromiter(chain.from_iterable(skips), np.int64, len(owner)))
        self.made += made
        self.ids = np.append(self.ids, ids)
        self.sizes = np.append(self.sizes, sizes)
        self.turns = np.append(self.turns, turns)
        return range(len(self.made) - len(made), len(self.made))

    def _encode_words(self, made: list[str], owner: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in a row, and each word's numbers of ids and turns.
        The word ``owner[i]`` skips the turn ``skips[i]``."""
        length = np.fromiter(map(len, made), np.int64, len(made))
        order = np.argsort(length, kind="stable")
        length = length[order]
        # Skipped turns in the order of the words' lengths.
        place = np.empty(len(made), np.int64)
        place[order] = np.arange(len(made))
        by_place = np.argsort(place[owner], kind="stable")
        owner, skips = place[owner][by_place], skips[by_place]
        ids, sizes, turns = [], np.zeros(len(made), np.int64), np.zeros(len(made), np.int64)
        start = 0
        while start < len(made):
            shortest = int(length[start])
            if shortest > LONGEST:
                end = start + 1
                skipped = set(skips[slice(*np.searchsorted(owner, (start, end)))].tolist())
                symbols, turns[start] = _merge_long(self.words, self.words.characters[_codes(made[order[start]])], skipped)
                found, sizes[start:end] = self._with_bytes(symbols[None])
            else:
                # Words of about equal length share a matrix.
                width = min(shortest + shortest // 4 + 1, LONGEST)
                end = min(int(np.searchsorted(length, width, "right")), start + CELLS // width)
                symbols = np.full((end - start, width), -1, np.int64)
                symbols[np.arange(width) < length[start:end, None]] = self.words.characters[_codes("".join([made[i] for i in order[start:end].tolist()]))]
                # A merge offers two others at most, so there are fewer turns than this.
                skipped = np.zeros((end - start, 3 * width), bool)
                here = slice(*np.searchsorted(owner, (start, end)))
                skipped[owner[here] - start, skips[here]] = True
                symbols, turns[start:end] = _merge(self.words, symbols, skipped)
                found, sizes[start:end] = self._with_bytes(symbols)
            ids.append(found)
            start = end
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return _gather(flat, sizes, place), sizes[place], turns[place]

    def _with_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids for the symbols in each row, and their number; a character that
        is no piece has the ids of its bytes."""
        kept = symbols >= 0
        ids, sizes = symbols[kept], kept.sum(1)
        other = np.flatnonzero(ids >= _OTHER)
        if len(other):
            coded = [chr(c).encode() for c in (ids[other] - _OTHER).tolist()]
            each = np.ones(len(ids), np.int64)
            each[other] = [len(x) for x in coded]
            sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes), each, len(sizes)).astype(np.int64)
            spread = np.repeat(ids, each)
            spread[spread >= _OTHER] = np.frombuffer(b"".join(coded), np.uint8) + np.int64(self.words.first_byte)
            ids = spread
        return ids.astype(np.int32), sizes

    def _split(self, text: str) -> list[str]:
        """Parts of a text that no merge crosses."""
        parts = _SEGMENT.findall(" " + text)  # a space stands before every first word
        if max(map(len, parts)) <= LONGEST:
            return parts
        return [part for w in parts for part in (self._split_long(w) if len(w) > LONGEST else [w])]

    def _split_long(self, word: str) -> list[str]:
        codes = _codes(word).astype(np.int64)
        pair = codes[:-1] << 21 | codes[1:]
        at = np.minimum(np.searchsorted(self.words.inside, pair), len(self.words.inside) - 1)
        cuts = [0, *(np.flatnonzero(self.words.inside[at] != pair) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in pairwise(cuts)]

    def _gaps(self, keys: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Turns from one skipped merge to the next, for the draws with these
        numbers."""
        draw = _mixed(keys + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        even = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
        return np.minimum(np.log(even) / np.log1p(-self.dropout), 2.0**31).astype(np.int64) + 1

    def _drawn(self, state: np.ndarray, keys: np.ndarray) -> None:
        """Replaces usual segmentations by those that the keys draw."""
        active, turn = np.arange(len(state)), np.full(len(state), -1)
        for number in count():
            turn = turn + self._gaps(keys[active], np.array(number))
            reached = turn < self.turns[state[active]]
            active, turn = active[reached], turn[reached]
            if not len(active):
                return
            steps, back = np.unique(state[active] << 32 | turn, return_inverse=True)
            steps = steps.tolist()
            fresh = [x for x in steps if x not in self.next]
            old = [(self.made[x >> 32], x & 0xFFFFFFFF) for x in fresh]
            self.next.update(zip(fresh, self._add([(word, (*skips, x)) for (word, skips), x in old]), strict=True))
            state[active] = np.array([self.next[x] for x in steps])[back]

    def _all_skips(self, words: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All turns that the keys may skip, each with its word's place."""
        # Every turn before a skip was a merge or another skip. A word has fewer
        # merges than characters, and each offers two others at most.
        merges = np.fromiter(map(len, words), np.int64, len(words)) - 1
        active, turn = np.arange(len(words)), np.full(len(words), -1)
        owners, turns = [active[:0]], [turn[:0]]
        for number in count():
            turn = turn + self._gaps(keys[active], np.array(number))
            reached = turn < np.minimum(merges[active] + number, 3 * merges[active])
            active, turn = active[reached], turn[reached]
            if not len(active):
                return np.concatenate(owners), np.concatenate(turns)
            owners.append(active)
            turns.append(turn)

    def encode(self, texts: list[str | None], keys: list[int] | None = None) -> list[bytes]:
        """The ids of each text as 32-bit integers in a row. Texts with
        different ``keys`` have their merges skipped independently."""
        if len(self.made) > REMEMBERED:
            self._forget()
        split = [self._split(t) if t else [] for t in texts]
        sizes = np.array([len(x) for x in split], np.int64)
        ends = np.cumsum(sizes)
        words = list(chain.from_iterable(split))
        # A word that occurs once is encoded with the skips that it draws.
        fresh = [w for w, n in Counter(words).items() if w not in self.first and (not self.dropout or (n > 1 and len(w) <= REMEMBERED_CHARS))]
        self.first.update(zip(fresh, self._add([(w, ()) for w in fresh]), strict=True))
        state = np.fromiter(map(self.first.get, words, repeat(-1)), np.int64, len(words))
        ids, n_ids = self.ids, self.sizes
        if self.dropout and len(words):
            each = np.array([k % 2**64 for k in keys or [0] * len(texts)], np.uint64) ^ _mixed(np.array([self.seed % 2**64], np.uint64))
            position = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
            drawn = _mixed(np.repeat(_mixed(each), sizes) + position.astype(np.uint64))
            known, single = np.flatnonzero(state >= 0), np.flatnonzero(state < 0)
            part = state[known]
            self._drawn(part, drawn[known])
            state[known] = part
            alone = [words[i] for i in single.tolist()]
            own, n_own, _ = self._encode_words(alone, *self._all_skips(alone, drawn[single]))
            state[single] = len(self.made) + np.arange(len(single))
            ids, n_ids = np.append(self.ids, own), np.append(self.sizes, n_own)
        packed = _gather(ids, n_ids, state).tobytes()
        cuts = (4 * np.append(0, np.cumsum(n_ids[state]))[np.append(0, ends)]).tolist()
        return [packed[a:b] for a, b in pairwise(cuts)]

    def decode(self, ids: bytes) -> str:
        """The text that :meth:`encode` was given."""
        return b"".join(map(self.words.texts.__getitem__, np.frombuffer(ids, np.int32).tolist())).decode()[1:]


def encode(
    docs: DataFrame,
    model: str,
    text: str = "text",
    key: str = "doc_id",
    keep: tuple[str, ...] = ("doc_id",),
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """``keep`` columns of every row with ``pieces`` (ids of its text),
    ``n_pieces`` and ``lossless``, whether decoding gave the text back.

    ``model`` is the path of a SentencePiece ``.model`` file that every
    executor can read. The column ``key``, the text and a word's position in it
    decide which merges the word skips. Null and empty texts have no
    pieces; repeated rows get equal pieces."""
    pick = F.xxhash64(F.col(key), F.col(text)).cast("string")
    packed = F.concat(pick, F.lit(":"), F.coalesce(F.col(text), F.lit("")))

    def make():
        encoder = Encoder(model, dropout, seed)

        def work(rows: list[str]) -> list[pa.Array]:
            numbers, texts = zip(*((int(v), t) for v, _, t in (r.partition(":") for r in rows)), strict=True)
            ids = encoder.encode(list(texts), list(numbers))
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
            same = [encoder.decode(x) == t for x, t in zip(ids, texts, strict=True)]
            return [pa.ListArray.from_arrays(offsets, values), pa.array(sizes), pa.array(same)]

        return work

    return map_texts(docs.withColumn("_packed_", packed), "_packed_", keep, "pieces array<int>, n_pieces long, lossless boolean", make)
