"""Removing long strings that occur more than once in a corpus.

A byte is removed when it is covered by a ``LENGTH``-byte string that also
starts elsewhere, in another text or the same one. Three steps find these
strings exactly, without comparing texts pair by pair:

1. Each ``LENGTH``-byte window has an anchor, its ``GRAM``-byte part with the
   least hash. Equal windows have equal anchors at equal places, so only
   anchors that occur again can stand in a repeated window.
2. An anchor's excerpt is all that its windows can cover. If the same excerpt
   occurs twice, all of its windows are repeated. Otherwise the different
   excerpts of an anchor are compared: many of them, aligned at their anchors,
   form a collection whose suffix order is built column by column. Each round
   puts one symbol in front of every excerpt's suffix and updates the order of
   the suffixes and the common prefixes of neighbours. A suffix that shares
   ``LENGTH`` bytes with a neighbour starts a repeated string.
3. The texts are read again and the covered bytes are cut out.

Suffixes in different columns cannot match, so a round needs no more than the
order and prefixes of the round before; they stay in memory. An anchor with
more excerpts than a task should hold has the hashes of its windows counted.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.llm.arrow import by_size, ship_library

LENGTH = 200
GRAM = 32
# Bytes on the left of an anchor that its windows can reach.
LEFT = LENGTH - GRAM
WIDTH = LEFT + LENGTH
# Window starts that are hashed at a time.
CHUNK = (1 << 20) - 2 * WIDTH
# The fewest excerpts of an anchor that are counted by hash, and the excerpts
# that are put in order together.
LEAST_HOT = 1000
TOGETHER = 20_000

_BASE = 0x9E3779B97F4A7C15
_SIZE = CHUNK + 2 * WIDTH


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(_SIZE, base, np.uint64)), dtype=np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hasher:
    """Finds the anchors of byte strings by a rolling hash."""

    def __init__(self):
        self.symbols = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
        self.up, self.down = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))

    def anchors(self, data: np.ndarray):
        """Parts of ``data`` with their anchors: for runs of windows with one
        anchor the first start, the anchor's place, its hash, and the hash of
        its excerpt."""
        windows = len(data) - LENGTH + 1
        for begin in range(0, windows, CHUNK):
            end = min(begin + CHUNK, windows)
            low, high = max(begin - LEFT, 0), min(end + LEFT + LENGTH, len(data))
            part = data[low:high]
            sums = np.append(np.uint64(0), np.cumsum(self.symbols[part] * self.down[: len(part)], dtype=np.uint64))
            grams = _mix((sums[GRAM:] - sums[:-GRAM]) * self.up[: len(part) - GRAM + 1])
            # The place in the lower bits makes the leftmost of equal grams the least.
            key = grams >> np.uint64(20) << np.uint64(20) | np.arange(len(grams), dtype=np.uint64)
            width = LEFT + 1
            padded = np.append(key, np.full(-len(key) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
            ahead = np.minimum.accumulate(padded, 1).ravel()
            behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
            first, last = begin - low, end - low
            place = (np.minimum(behind[first:last], ahead[first + LEFT : last + LEFT]) & np.uint64((1 << 20) - 1)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            place = place[starts]
            a, b = np.maximum(place - LEFT, 0), np.minimum(place + LENGTH, len(part))
            excerpt = _mix((sums[b] - sums[a]) * self.up[a] + ((place - a) << 10 | (b - place)).astype(np.uint64))
            yield begin + starts, low + place, grams[place].view(np.int64), excerpt.view(np.int64)


def repeated_starts(excerpts: list[bytes], left: list[int]) -> np.ndarray:
    """For each of different excerpts, with so many bytes on the left of its
    anchor, whether a string that starts at each of ``LEFT + 1`` places is
    also in another excerpt. Place ``LEFT`` is where the anchor stands."""
    n = len(excerpts)
    size, left_ = np.array([len(e) for e in excerpts]), np.array(left)
    column = np.arange(WIDTH)
    inside = (column >= (LEFT - left_)[:, None]) & (column < (LEFT - left_ + size)[:, None])
    text = np.zeros((n, WIDTH), np.uint8)
    text[inside] = np.frombuffer(b"".join(excerpts), np.uint8)
    text, inside = text.T.copy(), inside.T.copy()
    found = np.zeros((LEFT + 1, n), bool)
    order, common = np.arange(n), np.zeros(n + 1, np.int16)
    for c in range(WIDTH - 1, -1, -1):
        symbol = text[c][order]
        placed = np.argsort(symbol, kind="stable")
        longer = np.zeros(n + 1, np.int16)
        at = 0
        for count in np.bincount(symbol):
            if count > 1:
                # Neighbours now share what all suffixes between them shared.
                before = placed[at : at + count]
                longer[at + 1 : at + count] = np.minimum.reduceat(common, before + 1)[:-1] + 1
            at += count
        order = order[placed]
        # Beyond an excerpt's ends nothing is shared.
        outside = ~inside[c][order]
        longer[:-1][outside] = 0
        longer[1:][outside] = 0
        common = longer
        if c <= LEFT:
            found[c][order] = np.maximum(common[:-1], common[1:]) >= LENGTH
    return found.T


def _per_text(docs: DataFrame, marks: DataFrame, key: str, text: str, how: str) -> DataFrame:
    """Rows of ``docs`` (key and text) with the marks of their text."""
    return docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(marks, "id", how)


def _data(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def cut_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", characters: bool = False) -> DataFrame:
    """``key``, ``text`` without its repeated strings, ``n_bytes``,
    ``n_removed`` and ``n_spans``, the removed runs, for every row.

    The text comes back as bytes, since a cut may fall inside a character;
    with ``characters`` it is a string without such broken characters.

    Strings are judged on the input, and none crosses from one text to the
    next. Null texts count as empty; texts shorter than ``LENGTH`` bytes stay
    as they are. Rows that repeat a key must have one text: they are cut as
    copies of each other."""
    spark = docs.sparkSession
    ship_library(spark)
    folder = f"{shared_dir(spark)}/repeats-{uuid.uuid4().hex}"

    def mark(batches):
        hasher = Hasher()
        for batch in batches:
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                last = -1
                for _, place, anchor, excerpt in hasher.anchors(_data(t or "")):
                    # The windows on both sides of a part's border may share an anchor, which stands in the text once.
                    new = place > last
                    last = place[-1]
                    columns = [np.full(new.sum(), i), place[new], anchor[new], excerpt[new]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "place", "anchor", "excerpt"])

    docs.select(key, text).mapInArrow(mark, "id long, place long, anchor long, excerpt long").write.parquet(f"{folder}/anchors")
    every = spark.read.parquet(f"{folder}/anchors")
    again = every.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("excerpt") == F.max("excerpt")).alias("same")).where("n > 1").select("anchor", "same").checkpoint()
    every.join(again, "anchor").write.parquet(f"{folder}/again")
    marks = spark.read.parquet(f"{folder}/again")

    # One text shows each excerpt of the anchors that have several.
    shown = marks.where("not same").groupBy("anchor", "excerpt").agg(F.count("*").alias("n"), F.min(F.struct("id", "place")).alias("at")).checkpoint()
    total = shown.count()
    share = max(LEAST_HOT, total // int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Fewer anchors than tasks have more than a task's share.
    hot = F.broadcast(shown.groupBy("anchor").agg(F.count("*").alias("of")).where(F.col("of") > share).select("anchor", F.lit(True).alias("hot")))
    sought = shown.join(hot, "anchor", "left").groupBy(F.col("at.id").alias("id")).agg(F.collect_list(F.struct("at.place", "anchor", "excerpt", F.coalesce("hot", F.lit(False)).alias("hot"))).alias("marks"))

    def excerpts(batches):
        for batch in (part for whole in batches for part in by_size(whole, 1)):
            rows = []
            for t, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data = t.encode()
                rows += [(m["anchor"], m["excerpt"], m["hot"], min(m["place"], LEFT), data[max(m["place"] - LEFT, 0) : m["place"] + LENGTH]) for m in found]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(x), k) for x, k in zip(columns, kinds, strict=True)], names=["anchor", "excerpt", "hot", "left", "bytes"])

    _per_text(docs, sought, key, text, "inner").mapInArrow(excerpts, "anchor long, excerpt long, hot boolean, left int, bytes binary").write.parquet(f"{folder}/excerpts")
    shown_bytes = spark.read.parquet(f"{folder}/excerpts")

    def compare(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TOGETHER:
                table = pa.Table.from_batches(held).combine_chunks()
                anchor = table.column(0).to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield from compared(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held:
            yield from compared(pa.Table.from_batches(held))

    def compared(table: pa.Table):
        starts = repeated_starts(table.column(3).to_pylist(), table.column(2).to_pylist())
        bits = [row.tobytes() for row in np.packbits(starts, axis=1)]
        yield pa.RecordBatch.from_arrays([table.column(0).combine_chunks(), table.column(1).combine_chunks(), pa.array(bits, pa.binary())], names=["anchor", "excerpt", "starts"])

    ordered = shown_bytes.where("not hot").select("anchor", "excerpt", "left", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    verdicts = ordered.mapInArrow(compare, "anchor long, excerpt long, starts binary")

    # Windows of anchors with very many excerpts, each counted by its hash.
    at = F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("from")
    windows = shown_bytes.where(F.col("hot") & (F.length("bytes") >= LENGTH)).select("anchor", "excerpt", "left", "bytes", at)
    hashed = windows.select("anchor", "excerpt", (F.col("from") + LEFT - F.col("left")).alias("start"), F.xxhash64(F.substring("bytes", F.col("from") + 1, F.lit(LENGTH))).alias("window"))
    twice = hashed.groupBy("start", "anchor", "window").agg(F.count("*").alias("n"))
    places = hashed.join(twice.where("n > 1").drop("n"), ["start", "anchor", "window"], "left_semi").groupBy("anchor", "excerpt").agg(F.collect_list("start").alias("places"))

    judged = verdicts.withColumn("places", F.lit(None).cast("array<int>")).unionByName(places.withColumn("starts", F.lit(None).cast("binary")))
    whole = shown.where("n > 1").select("anchor", "excerpt", F.lit(True).alias("whole"))
    verdict = shown.select("anchor", "excerpt").join(judged, ["anchor", "excerpt"], "left").join(whole, ["anchor", "excerpt"], "left").where("whole or starts is not null or places is not null")
    # Stored, so that Spark can split the rows of a very frequent excerpt in the next join.
    verdict.write.parquet(f"{folder}/verdicts")
    found = marks.join(spark.read.parquet(f"{folder}/verdicts"), ["anchor", "excerpt"], "left").where("same or whole or starts is not null or places is not null")
    cuts = found.groupBy("id").agg(F.collect_list(F.struct("place", (F.col("same") | F.coalesce("whole", F.lit(False))).alias("whole"), "starts", "places")).alias("marks"))

    def cut(batches):
        hasher = Hasher()
        for batch in (part for all_ in batches for part in by_size(all_, 1)):
            rows = [_cut(hasher, t, m) for t, m in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            kept, size, removed, spans = zip(*rows, strict=True) if rows else [[]] * 4
            left = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if characters else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), left, *(pa.array(x, pa.int64()) for x in (size, removed, spans))], names=[key, text, "n_bytes", "n_removed", "n_spans"])

    return _per_text(docs, cuts, key, text, "left").mapInArrow(cut, f"`{key}` long, `{text}` {'string' if characters else 'binary'}, n_bytes long, n_removed long, n_spans long")


def _cut(hasher: Hasher, text: str, marks: list[dict] | None) -> tuple[bytes, int, int, int]:
    """A text without its repeated strings, its size, and how many bytes and
    runs were removed."""
    data = _data(text)
    if not marks:
        return data.tobytes(), len(data), 0, 0
    known = {m["place"]: m for m in marks}
    change = np.zeros(len(data) + 1, np.int32)
    for starts, places, _, _ in hasher.anchors(data):
        ends = np.append(starts[1:], min(starts[0] + CHUNK, len(data) - LENGTH + 1))
        for place, start, end in zip(places.tolist(), starts.tolist(), ends.tolist(), strict=True):
            m = known.get(place)
            if m is None:
                continue
            if m["whole"]:
                change[start] += 1
                change[end + LENGTH - 1] -= 1
                continue
            repeated = np.zeros(LEFT + 1, bool)
            if m["starts"] is not None:
                repeated = np.unpackbits(np.frombuffer(m["starts"], np.uint8), count=LEFT + 1).astype(bool)
            else:
                repeated[m["places"]] = True
            some = np.flatnonzero(repeated) + place - LEFT
            some = some[(some >= start) & (some < end)]
            change[some] += 1
            np.subtract.at(change, some + LENGTH, 1)
    covered = np.cumsum(change[:-1]) > 0
    spans = int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[:1].sum())
    return data[~covered].tobytes(), len(data), int(covered.sum()), spans
