"""Scoring texts with a log-bilinear language model.

The most frequent words have vectors of their own, and the more text there is
to learn from, the more words have one. Words are sorted by their endings and
cut into classes of equal size, and the rarer words of a class share one vector.
The sum of the vectors of the two words before a token is multiplied with the
vectors of all classes, which gives the probability of its class, and then with
those of all words in that class. Both steps are normalised, so the scores are
log-probabilities. A rarer word's share of its vector comes from its count.

The vectors are learned from every text with noise-contrastive estimation:
each core trains a copy of the model on its part of the texts, and the copies
are averaged. A first round with few texts gives all copies a common start.
How the texts are split over the cores changes the scores slightly.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.llm.arrow import by_size, ship_library

END = b"\n"  # no word holds white space
# Words whose counts every task knows: the most frequent ones, up to so many.
# The others are joined to their counts.
FREQUENT = 300_000
# Size of the vectors, tokens in a training step for each class of words.
VECTOR, BATCH, RATE = 32, 64, 0.1
# A corpus below this many tokens is gone through several times.
TOKENS, PASSES = 1 << 21, 8
# Share of the texts that the first round learns from.
FIRST = 1 / 16
# Tokens that are scored at a time, rows whose exponentials are summed at a
# time, and numbers in a part of the weights.
ROWS, EXPONENTS, PART = 1 << 16, 1 << 10, 1 << 18


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case, and its end."""
    return [*(text or "").encode().lower().split(), END]


def _split(texts: pa.Array) -> pa.ListArray:
    """The words of each text, without its end; null for a text without words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


@dataclass
class Tokens:
    """What :func:`words_of` gives for some texts in a row, with each word looked
    up once: ``words`` are the different ones, ``own`` has the place of each
    token among them, and texts begin at ``starts``."""

    words: list[bytes]
    own: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        split = _split(texts)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False) + 1, dtype=np.int64)
        found = split.flatten().cast(pa.binary()).dictionary_encode()
        own = np.full(ends[-1] if len(ends) else 0, len(found.dictionary))
        inside = np.ones(len(own), bool)
        inside[ends - 1] = False
        own[inside] = found.indices.to_numpy()
        return cls([*found.dictionary.to_numpy(zero_copy_only=False).tolist(), END], own, np.append(0, ends)[:-1])


@dataclass
class Vocabulary:
    """``known`` numbers the frequent words; ``unit`` and ``count`` belong to
    these numbers. A unit is a word with its own vector or the rarer words of a
    class, which come last in it. Class ``c`` has the units from ``first[c]`` up
    to ``first[c + 1]``; its words' reversed bytes start at ``bounds[c - 1]``.
    ``within`` is the log10 of the total count of a unit of rarer words, and 0
    for others."""

    known: dict[bytes, int]
    unit: np.ndarray
    count: np.ndarray
    first: np.ndarray
    bounds: list[bytes]
    within: np.ndarray
    least: int
    tokens: int
    types: int

    def rest(self, words: list[bytes]) -> np.ndarray:
        """The units of words without vectors of their own."""
        classes = np.fromiter((bisect_right(self.bounds, w[::-1]) for w in words), np.int64, len(words))
        return self.first[classes + 1] - 1

    def numbers(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of each word, or -1, and its unit."""
        number = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        unit = self.unit[number]
        rare = np.flatnonzero(number < 0)
        unit[rare] = self.rest([words[i] for i in rare.tolist()])
        return number, unit

    def numbers_of(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """What :meth:`numbers` gives, for each token."""
        number, unit = self.numbers(tokens.words)
        return number[tokens.own], unit[tokens.own]

    def before(self, unit: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The units one and two places before each token of texts in a row;
        ends of texts stand before each start."""
        end = self.numbers([END])[1][0]
        one, two = np.append(end, unit[:-1]), np.append([end, end], unit[:-2])[: len(unit)]
        one[starts] = two[starts] = end
        two[starts[starts + 1 < np.append(starts[1:], len(unit))] + 1] = end
        return one, two


@dataclass
class Weights:
    """Vectors of the units one and two places back, and of the predicted
    units and then classes; the last number of a predicted one is its bias."""

    one: np.ndarray
    two: np.ndarray
    out: np.ndarray

    @classmethod
    def of(cls, flat: np.ndarray, units: int) -> Weights:
        one, two, out = np.split(flat, [units * VECTOR, 2 * units * VECTOR])
        return cls(one.reshape(-1, VECTOR), two.reshape(-1, VECTOR), out.reshape(-1, VECTOR + 1))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.one, self.two, self.out)])

    def context(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        made = np.ones((len(one), VECTOR + 1), np.float32)
        np.add(self.one.take(one, 0), self.two.take(two, 0), out=made[:, :-1])
        return made


def _descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
    """An AdaGrad step for different rows. Rows with a gradient of 0 stay."""
    found = gradient * gradient
    found += squares[rows]
    squares[rows] = found
    np.sqrt(found, out=found)
    np.divide(gradient, found, out=found)
    found *= RATE
    weights[rows] -= found


def _by_unit(unit: np.ndarray, gradient: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray]:
    """The units that occur, and the sum of the columns of each."""
    used = np.zeros(units, bool)
    used[unit] = True
    place, rows = (np.cumsum(used) - 1)[unit], np.flatnonzero(used)
    return rows, np.stack([np.bincount(place, g, len(rows)) for g in gradient]).astype(np.float32).T


def _contrast(half: np.ndarray, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of halved contexts, without their last number, and of vectors
    when each row's own vector is told from noise that has every vector once."""
    # The logistic function of x is (1 + tanh(x / 2)) / 2.
    error = half @ vectors.T.copy()
    np.tanh(error, out=error)
    error += 1
    flat, at = error.reshape(-1), np.arange(0, error.size, len(vectors)) + own
    flat[at] = 2 * flat[at] - 2  # once as itself, once as noise
    return error @ vectors[:, :-1], error.T @ half


def train(weights: Weights, first: np.ndarray, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
    """Changes ``weights`` by noise-contrastive estimation on batches of
    tokens: the units two places before, one before, and their own. A token's
    class is told from all classes, and its unit from all of its class."""
    squares = Weights(*map(np.ones_like, (weights.one, weights.two, weights.out)))
    units, to_out = first[-1], np.empty_like(weights.out)
    for two, one, unit in batches:
        order = np.argsort(unit)
        two, one, unit = two[order], one[order], unit[order]
        ends = np.searchsorted(unit, first)
        half = weights.context(one, two)
        half *= 0.5
        to_out.fill(0)
        to_half, to_out[units:] = _contrast(half, weights.out[units:], np.repeat(np.arange(len(first) - 1), np.diff(ends)))
        for c in np.flatnonzero(np.diff(ends)):
            rows, members = slice(ends[c], ends[c + 1]), slice(first[c], first[c + 1])
            more, to_out[members] = _contrast(half[rows], weights.out[members], unit[rows] - first[c])
            to_half[rows] += more
        _descend(weights.out, squares.out, slice(None), to_out)
        columns = np.multiply(to_half.T, 0.5, order="C", dtype=float)
        _descend(weights.one, squares.one, *_by_unit(one, columns, units))
        _descend(weights.two, squares.two, *_by_unit(two, columns, units))


def _log_shares(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Natural log of the share that each row's ``own`` column has."""
    found, total = scores[np.arange(len(own)), own], np.empty(len(own), np.float32)
    with np.errstate(over="ignore"):
        for at in range(0, len(own), EXPONENTS):  # few at a time stay in a core's cache
            np.exp(scores[at : at + EXPONENTS]).sum(1, out=total[at : at + EXPONENTS])
    if not (1e-30 < total.min() and total.max() < np.inf):  # too far from 1 for these numbers
        top = scores.max(1)
        return found - top - np.log(np.exp(scores - top[:, None]).sum(1))
    return found - np.log(total)


def log_probabilities(weights: Weights, first: np.ndarray, two: np.ndarray, one: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Log10 probability of each unit after the two before it."""
    made, out = np.empty(len(unit), np.float32), weights.out.T.copy()
    classes = np.repeat(np.arange(len(first) - 1, dtype=np.uint16), np.diff(first))  # so short numbers are sorted by radix
    for at in range(0, len(unit), ROWS):
        here = unit[at : at + ROWS]
        context, own = weights.context(one[at : at + ROWS], two[at : at + ROWS]), classes[here]
        found = _log_shares(context @ out[:, first[-1] :], own)
        order = np.argsort(own, kind="stable")
        ends = np.searchsorted(own[order], np.arange(len(first)))
        for c in np.flatnonzero(np.diff(ends)):
            rows = order[ends[c] : ends[c + 1]]
            found[rows] += _log_shares(context.take(rows, 0) @ out[:, first[c] : first[c + 1]], here[rows] - first[c])
        made[at : at + ROWS] = found / np.log(10)
    return made


@dataclass
class LanguageModel:
    """``counts`` has all words of the corpus with their counts."""

    vocabulary: Vocabulary
    weights: Weights
    counts: DataFrame


def _count_words(docs: DataFrame, text: str) -> DataFrame:
    def count(batches):
        for batch in (part for whole in batches for part in by_size(whole, 0, 32 << 20)):
            yield pa.RecordBatch.from_arrays(_split(batch.column(0)).flatten().cast(pa.binary()).value_counts().flatten(), names=["word", "n"])
            yield pa.RecordBatch.from_pydict({"word": [END], "n": [batch.num_rows]})

    folder = f"{shared_dir(docs.sparkSession)}/words-{uuid.uuid4().hex}"
    docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary, and the total count of each unit's words, where every
    word of a unit of rarer ones has one more and an unseen word one."""
    # The lowest count that no more than FREQUENT words reach.
    least, reached, tokens, types = 1, 0, 0, 0
    levels = counts.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).collect()  # fewer than the root of twice the tokens
    for r in levels:
        reached += r["n"]
        tokens, types = tokens + r["count"] * r["n"], types + r["n"]
        if reached > FREQUENT and least == 1:
            least = r["count"] + 1
    frequent = counts.where(F.col("count") >= least).toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    words, number = frequent.column("word").to_pylist(), frequent.column("count").to_numpy()
    with_vector = min(int(tokens**0.5), len(words))
    classes = int(with_vector**0.5) + 1
    ordered = sorted(range(with_vector), key=lambda i: words[i][::-1])
    cuts = np.arange(classes + 1) * with_vector // classes
    first = cuts + np.arange(classes + 1)  # a unit of rarer words at the end of each class
    bounds = [words[ordered[i]][::-1] for i in cuts[1:-1]]
    made = Vocabulary({w: i for i, w in enumerate(words)}, np.zeros(len(words) + 1, np.int64), np.append(number, 0), first, bounds, np.zeros(first[-1]), least, tokens, types)
    place = np.arange(with_vector)
    made.unit[ordered] = place + np.searchsorted(cuts, place, "right") - 1
    made.unit[with_vector:-1] = made.rest(words[with_vector:])
    total = np.ones(first[-1])
    total[made.unit[:with_vector]] = number[:with_vector]
    np.add.at(total, made.unit[with_vector:-1], number[with_vector:] + 1)
    shared = counts.sparkSession.sparkContext.broadcast(replace(made, known={}))

    def rest(batches):
        found = np.zeros(len(total), np.int64)
        for batch in batches:
            np.add.at(found, shared.value.rest(batch.column(0).to_pylist()), batch.column(1).to_numpy() + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], names=["unit", "n"])

    if least > 1:
        for r in counts.where(F.col("count") < least).mapInArrow(rest, "unit long, n long").groupBy("unit").agg(F.sum("n").alias("n")).collect():
            total[r["unit"]] += r["n"]
    made.within[first[1:] - 1] = np.log10(total[first[1:] - 1])
    return made, total


def learn(docs: DataFrame, text: str = "text", seed: int = 0) -> LanguageModel:
    """A model of all texts of ``docs``; null texts count as empty."""
    spark = docs.sparkSession
    ship_library(spark)
    counts = _count_words(docs, text)
    vocabulary, total = _vocabulary(counts)
    first, units = vocabulary.first, len(total)
    # Before training, the biases alone give each class and unit its share.
    random, by_class = np.random.default_rng(seed), np.add.reduceat(total, first[:-1])
    out = np.zeros((units + len(by_class), VECTOR + 1), np.float32)
    out[:, -1] = np.log(np.append(total / np.repeat(by_class, np.diff(first)), by_class / total.sum()))
    flat = Weights(*random.normal(0, 0.1, (2, units, VECTOR)).astype(np.float32), out).flat()
    known = spark.sparkContext.broadcast(vocabulary)
    passes = min(PASSES, 1 + TOKENS // max(vocabulary.tokens, 1))
    copies = min(spark.sparkContext.defaultParallelism, 1 + vocabulary.tokens // TOKENS)
    place = F.pmod(F.xxhash64(text), F.lit(1 << 20)) / (1 << 20)
    for part in (place < FIRST, place >= FIRST) if copies > 1 else (F.lit(True),):
        start = spark.sparkContext.broadcast(flat)

        def copy(texts, start=start):
            v, weights, seen = known.value, Weights.of(start.value.copy(), units), 0

            def batches():
                nonlocal seen
                draw = np.random.default_rng(seed)
                for batch in (part for whole in texts for part in by_size(whole, 0)):
                    tokens = Tokens.of(batch.column(0))
                    unit = v.numbers_of(tokens)[1]
                    one, two = v.before(unit, tokens.starts)
                    seen += len(unit)
                    for _ in range(passes):
                        order = draw.permutation(len(unit))
                        for rows in np.array_split(order, 1 + len(order) // (BATCH * len(first))):
                            yield two[rows], one[rows], unit[rows]

            train(weights, first, batches())
            made = weights.flat() * np.float32(seen)
            for i in range(0, len(made), PART):
                yield pa.RecordBatch.from_pydict({"part": [i // PART], "seen": [seen], "weights": [made[i : i + PART].tobytes()]})

        def add(batches):
            sums: dict[int, list] = {}
            for row in (r for b in batches for r in b.to_pylist()):
                found = sums.setdefault(row["part"], [0, 0.0])
                found[0] += row["seen"]
                found[1] = found[1] + np.frombuffer(row["weights"], np.float32)
            for i, (seen, made) in sums.items():
                yield pa.RecordBatch.from_pydict({"part": [i], "seen": [seen], "weights": [np.asarray(made, np.float32).tobytes()]})

        schema = "part long, seen long, weights binary"
        trained = docs.where(part).select(text).coalesce(copies).mapInArrow(copy, schema).repartition("part").mapInArrow(add, schema)
        rows = sorted(trained.collect(), key=lambda r: r["part"])  # one model in all
        if rows and rows[0]["seen"]:
            flat = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in rows]) / np.float32(rows[0]["seen"])
    return LanguageModel(vocabulary, Weights.of(flat, units), counts)


def score(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row ``key``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that the corpus has), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts alone) and ``score`` (by the model).

    Null texts count as empty: they have their end only. Keys are integers;
    rows that repeat a key get results of their own."""
    spark = docs.sparkSession
    ship_library(spark)
    folder = f"{shared_dir(spark)}/scores-{uuid.uuid4().hex}"
    counts, v = model.counts, model.vocabulary
    shared = spark.sparkContext.broadcast((v, model.weights))

    def first(batches):
        v, weights = shared.value
        log_count = np.log10(v.count + 1)
        for batch in (part for whole in batches for part in by_size(whole, 2)):
            tokens = Tokens.of(batch.column(2))
            starts = tokens.starts
            number, unit = v.numbers_of(tokens)
            one, two = v.before(unit, starts)
            shares = np.where(v.within[unit] > 0, log_count[number] - v.within[unit], 0) + log_probabilities(weights, v.first, two, one, unit)
            at = np.flatnonzero(number < 0)
            words = pa.array([tokens.words[i] for i in tokens.own[at].tolist()], pa.binary())
            rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, np.append(starts, len(number))), pa.int32()), words)
            sums = [np.add.reduceat(x, starts) for x in (np.ones(len(number), np.int64), (number >= 0).astype(np.int64), log_count[number], shares)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, sums), rare], names=["row", key, "n", "known", "base", "own", "rare"])

    # A number for each row, since keys may repeat; it is stored with the row.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias(key), F.col(text))
    rows.mapInArrow(first, f"row long, `{key}` long, n long, known long, base double, own double, rare array<binary>").write.parquet(folder)
    part = spark.read.parquet(folder)
    seldom = counts.where(F.col("count") < v.least)
    joined = part.select("row", F.explode("rare").alias("word")).join(seldom, "word").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("logs"))

    def plus(column: str, other: str) -> Column:
        return F.col(column) + F.coalesce(F.col(other), F.lit(0))

    return part.drop("rare").join(joined, "row", "left").select(
        key,
        F.col("n").alias("n_tokens"),
        plus("known", "more").alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (plus("base", "logs") - F.col("n") * float(np.log10(v.tokens + v.types + 1))).alias("base_score"),
        plus("own", "logs").alias("score"),
    )
