"""Scores texts for toxicity with a weighted lexicon that is learned from labels.

Texts are folded first: lower case, look-alike letters and digits replaced by the Latin
letter they imitate, punctuation replaced by a space, invisible characters removed. An
Aho-Corasick automaton then finds the lexicon's entries, which are beginnings of words.
At each place the longest entry counts, so an exception phrase (weight 0) that contains
an entry silences it. The weights found, as a sum and relative to the text's length, give
the probability of the label.

A null text counts as empty. Rows with a null id or label teach nothing. Without toxic
examples, no text is found toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents from which entries are learned, at most (chosen by a hash of their
#: id); the lexicon and its calibration then take the same effort for any corpus.
SAMPLE = 40_000
#: Entries and exception phrases that a lexicon holds, at most.
ENTRIES = 20_000
#: Lengths of the word beginnings that may become entries; whole words may too.
_STEMS = (4, 5, 6, 8)

#: Letters of other scripts and the Latin letters they look like.
_LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "ո": "n",
    "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "τ": "t", "υ": "u", "ı": "i", "ɑ": "a", "ɡ": "g",
}
#: Digits and signs used in place of letters.
_DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_INVISIBLE = "­​‌‍⁠﻿"

_FOLD = {i: " " for i in range(128) if not chr(i).isalnum()}
_FOLD |= {ord(a): b for a, b in (_LOOK_ALIKES | _DIGITS).items()} | dict.fromkeys(map(ord, _INVISIBLE))
_FOLD |= {0xFF41 + i: chr(97 + i) for i in range(26)}  # full-width letters


def folded(text: str | None) -> str:
    """The text as the lexicon sees it; every word has a space before it."""
    return " " + (text or "").lower().translate(_FOLD) + " "


class Lexicon:
    """Entries (a space, then the beginning of a word) with their weights, and the
    coefficients that turn weights found into a probability."""

    def __init__(self, weights: dict[str, float], fit: tuple[float, float, float] = (-3.0, 1.0, 0.0)):
        self.weights, self.fit, self._automaton = weights, fit, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def matches(self, text: str) -> Iterator[tuple[int, str]]:
        """Ends and entries found in a folded text, the longest at each place. Entries share
        no letters, but the space that ends one may begin the next."""
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for entry in self.weights:
                self._automaton.add_word(entry, entry)
            self._automaton.make_automaton()
        longest: dict[int, tuple[int, str]] = {}
        for end, entry in self._automaton.iter(text) if self.weights else ():
            start = end + 1 - len(entry)
            longest[start] = max(longest.get(start, (end, entry)), (end, entry))
        free = 0
        for start in sorted(longest):
            if start >= free:
                yield longest[start]
                free = longest[start][0]

    def features(self, text: str | None) -> tuple[float, float]:
        text = folded(text)
        total = sum(self.weights[entry] for _, entry in self.matches(text))
        return math.log1p(total), math.log1p(1000 * total / len(text))

    def score(self, text: str | None) -> float:
        a, b = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.fit[0] + self.fit[1] * a + self.fit[2] * b))))


def _counts(sample: DataFrame, terms) -> DataFrame:
    """In how many documents with and without the label each of `terms(text)` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def out() -> pa.RecordBatch:
            batch = pa.record_batch([[t for t, _ in seen], [y for _, y in seen], list(seen.values())],
                                    pa.schema([("term", pa.string()), ("toxic", pa.int32()), ("n", pa.int64())]))
            seen.clear()
            return batch

        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen.update((t, toxic) for t in terms(text))
                if len(seen) > 300_000:
                    yield out()
        yield out()

    return (sample.select("text", "toxic").mapInArrow(count, "term string, toxic int, n long").groupBy("term")
            .agg(F.sum(F.col("n") * F.col("toxic")).alias("with"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("without")))


def _beginnings(text: str | None) -> set[str]:
    found = set()
    for word in set(folded(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in _STEMS if len(word) >= n)
    return found


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """`labels`: `doc_id` and `toxic` (0 or 1), of the documents that may be learned from.
    Half of the sample gives the lexicon, the other half its calibration."""
    usable = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n = usable.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    # The chosen ids are a bounded number, so the documents needn't move to meet them.
    chosen = usable.where(place < int(min(1.0, SAMPLE / max(n, 1)) * (1 << 30))).withColumn("half", place % 2)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    first, second = sample.where("half = 0"), sample.where("half = 1")
    toxic, clean = (chosen.where(f"half = 0 and toxic = {y}").count() for y in (1, 0))

    least = max(3, toxic // 200)
    odds = lambda a, b: F.log((F.col(a) + 0.5) / (toxic + 1)) - F.log((F.col(b) + 0.5) / (clean + 1))
    entries = (_counts(first, _beginnings).where(F.col("with") >= least).withColumn("weight", odds("with", "without"))
               .where("weight >= 2.5").orderBy(F.desc(F.col("weight") * F.sqrt("with")), "term").limit(ENTRIES).collect())
    lexicon = Lexicon({r.term: r.weight for r in entries})

    def phrases(text: str | None) -> set[str]:
        text, found = folded(text), set()
        for end, entry in lexicon.matches(text):
            start = end + 1 - len(entry)
            stop = text.find(" ", start + 1)
            before, after = text.rfind(" ", 0, start), text.find(" ", stop + 1)
            if before >= 0:
                found.add(text[before:stop + 1])
            if after >= 0:
                found.add(text[start:after + 1])
        return found

    harmless = (_counts(first, phrases).where(F.col("without") >= 5).where(odds("with", "without") < 0.5)
                .orderBy(F.desc("without"), "term").limit(ENTRIES).collect())
    lexicon = Lexicon(lexicon.weights | {r.term: 0.0 for r in harmless})

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [lexicon.features(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array([p[0] for p in pairs], pa.float64()), pa.array([p[1] for p in pairs], pa.float64()),
                                   batch.column("toxic")], ["a", "b", "toxic"])

    rows = second.select("text", "toxic").mapInArrow(measured, "a double, b double, toxic int").toArrow()
    if not pc.any(pc.equal(rows["toxic"], 1)).as_py():
        return lexicon  # nothing to calibrate with; a text without entries is then hardly toxic
    return Lexicon(lexicon.weights, _fitted(*(rows[c].to_numpy() for c in ("a", "b", "toxic"))))


def _fitted(a: np.ndarray, b: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a slight pull to 0, by Newton's method. More weight never
    makes a text less toxic: a negative slope is set to 0."""
    x, w = np.stack([np.ones(len(a)), a, b], 1), np.zeros(3)
    live = np.array([True, True, True])
    for _ in range(2):
        w = np.zeros(3)
        for _ in range(40):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (toxic - p) - 0.1 * w
            bend = (x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3)
            w[live] += np.clip(np.linalg.solve(bend[np.ix_(live, live)], slope[live]), -2, 2)
        if (w[1:] >= 0).all():
            break
        live[1:] &= w[1:] >= 0
    return tuple(map(float, w))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """`docs` with the column `toxicity` (0 to 1); a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shared.value.score(t.as_py()) for t in batch], pa.float64())

    return docs.drop("toxicity").withColumn("toxicity", score.asNondeterministic()("text"))
