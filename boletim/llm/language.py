"""Languages of a text as a mixture of n-gram models.

Each learned language has a distribution of letter trigrams. A document's
trigrams are taken as drawn from a mixture of them: expectation-maximisation
estimates the languages' proportions, and a penalised likelihood decides how
many languages the document holds. The trigram counts come from one pass of
partial sums over all labelled documents; trigrams are hashed, so a model
has ``GRAMS`` numbers for each language whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.arrow import map_texts, ship_library

GRAMS = 1 << 16
UNKNOWN = "und"
# Share of every language's distribution that is spread over all trigrams,
# so that an unseen one does not rule a language out.
NOISE = 0.01
# Characters of a text that are turned into numbers at a time.
CHUNK = 1 << 20
_EM_STEPS = 12


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed letter trigrams of a text and how often each occurs. What
    is not a letter counts as one break between words."""
    total = np.zeros(GRAMS, np.int64)
    text = (text or "").lower()
    tail = np.zeros(1, np.uint32)  # what the next part of the text continues
    for start in range(0, len(text), CHUNK):
        code = np.frombuffer(text[start : start + CHUNK].encode("utf-32-le", "replace"), np.uint32)
        ending = np.zeros(int(start + CHUNK >= len(text)), np.uint32)
        code = np.concatenate((tail, np.where(_letters()[code], code, np.uint32(0)), ending))
        code = code[np.concatenate(([True], (code[1:] != 0) | (code[:-1] != 0)))]
        if len(code) > 2:
            mixed = code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA6B) ^ code[2:] * np.uint32(0xC2B2AE35)
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            total += np.bincount(mixed >> np.uint32(16), minlength=GRAMS)
        tail = code[-2:]
    found = np.flatnonzero(total)
    return found, total[found]


@dataclass
class LanguageModel:
    """Learned languages in alphabetical order and, for each trigram, its
    probability in every language."""

    languages: list[str]
    probabilities: np.ndarray


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model from all rows with a language and a text with letters."""

    def partial(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams, n = gram_counts(t)
                if len(grams):
                    sums.setdefault(label, np.zeros(GRAMS, np.int64))[grams] += n
        for label, n in sums.items():
            grams = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(grams)), pa.array(grams), pa.array(n[grams])], names=["lang", "gram", "n"])

    ship_library(docs.sparkSession)
    labelled = docs.select(F.col(text), F.col(lang)).where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sums = labelled.mapInArrow(partial, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = sums.toPandas()  # at most GRAMS rows for each language
    languages = sorted(table["lang"].unique())
    counts = np.zeros((GRAMS, len(languages)))
    counts[table["gram"], table["lang"].map({x: i for i, x in enumerate(languages)})] = table["n"]
    p = (1 - NOISE) * counts / np.maximum(counts.sum(0), 1) + NOISE / GRAMS
    return LanguageModel(languages, p)


def _shares(p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``p`` by expectation-maximisation, and
    the log-likelihood that they reach."""
    share = np.full(p.shape[1], 1 / p.shape[1])
    if len(share) > 1:
        for _ in range(_EM_STEPS):
            share = share * ((n / (p @ share)) @ p) / n.sum()
    return share, float(n @ np.log(p @ share))


def mixture(model: LanguageModel, text: str | None) -> tuple[dict[str, float], bool]:
    """The languages of a text with their proportions, largest first, and
    whether they explain it better than evenly spread trigrams do.

    Languages are added in order of their proportion in the full mixture for
    as long as the Bayesian information criterion improves. A text that is
    null or has no letters has no language."""
    grams, n = gram_counts(text)
    if not len(grams) or not model.languages:
        return {}, False
    p = model.probabilities[grams]
    total = n.sum()
    order = np.argsort(-_shares(p, n)[0], kind="stable")
    chosen, share, best = order[:1], np.ones(1), float(n @ np.log(p[:, order[0]]))
    for size in range(2, len(order) + 1):
        more, likelihood = _shares(p[:, order[:size]], n)
        if likelihood - best <= 0.5 * np.log(total):
            break
        chosen, share, best = order[:size], more, likelihood
    ranked = sorted(zip(-share, chosen, strict=True))
    return {model.languages[i]: float(min(-s, 1)) for s, i in ranked}, best > -total * np.log(GRAMS)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every row with its languages.

    ``lang_pred`` is the language with the largest proportion, ``score`` that
    proportion, ``languages`` and ``shares`` the whole mixture, and ``fits``
    whether a learned language explains the text at all. A text that is null
    or has no letter gets ``und``, 0, empty lists and false. Repeated rows
    get equal results."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def work(texts: list[str | None]) -> list[pa.Array]:
            found = [mixture(known, t) for t in texts]
            return [
                pa.array([next(iter(m), UNKNOWN) for m, _ in found], pa.string()),
                pa.array([next(iter(m.values()), 0.0) for m, _ in found], pa.float64()),
                pa.array([list(m) for m, _ in found], pa.list_(pa.string())),
                pa.array([list(m.values()) for m, _ in found], pa.list_(pa.float64())),
                pa.array([fits for _, fits in found], pa.bool_()),
            ]

        return work

    return map_texts(docs, text, keep, "lang_pred string, score double, languages array<string>, shares array<double>, fits boolean", make)
