"""Grouping spelling variants: words that differ in one letter, joined without comparing pairs.

Every word of the vocabulary is changed in each way that one deleted or replaced letter
allows. Most changed words are no words. Blocked Bloom filters, one for every word length,
tell so without a shuffle: a word sets four bits of one 64-bit block. What passes a filter is
joined with the vocabulary and compared exactly, which removes the false positives. An
inserted letter needs no words of its own, as it is a deletion seen from the other side.

The filters of the whole vocabulary may not fit one task. Their size is known beforehand,
and beyond `FILTER_BYTES` they are made and asked in several parts.

Words are maximal runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with only A-Z
lowered. A null text has none. Repeated documents count each time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshrank.llm.common import WorkTables
from meshrank.llm.words import mixed

LETTERS = "A-Za-zÀ-ÿ"
#: Filters that a task holds at once.
FILTER_BYTES = 32 << 20
_BITS_PER_WORD = 24
#: Different words that a task counts before it passes them on.
_COUNTED_WORDS = 300_000
#: Changed words that are looked up at once.
_PROBES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def count_words(docs: DataFrame, shortest: int) -> DataFrame:
    """How often each word of at least `shortest` letters occurs in `docs` (`text`): `word`, `n`."""
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def passed_on() -> pa.RecordBatch:
            rows = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    counts.update(run.findall(text.as_py().lower().decode()))
                    if len(counts) > _COUNTED_WORDS:
                        yield passed_on()
        yield passed_on()

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class LengthFilters:
    """Blocked Bloom filters of the words' hashes, one for every word length."""

    def __init__(self, words_by_length: dict[int, int]):
        self.blocks = {length: -(-n * _BITS_PER_WORD // 64) for length, n in words_by_length.items()}
        self.bits: dict[int, np.ndarray] = {}

    def place(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of every hash and its bits there."""
        one, six = np.uint64(1), np.uint64(63)
        bits = one << (hashes & six)
        for shift in (6, 12, 18):
            bits |= one << (hashes >> np.uint64(shift) & six)
        return (hashes >> np.uint64(32)) * np.uint64(self.blocks[length]) >> np.uint64(32), bits

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """False where no word of the length has the hash."""
        if length not in self.bits:
            return np.zeros(len(hashes), bool)
        block, bits = self.place(length, hashes)
        return self.bits[length][block] & bits == bits


def _letters(words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Words of equal length as rows of letters, one byte each."""
    coded = [w.encode("latin-1") for w in words.to_pylist()]
    for length in sorted({len(c) for c in coded}):
        some = b"".join(c for c in coded if len(c) == length)
        yield length, np.frombuffer(some, np.uint8).reshape(-1, length)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(length - 1, _BASE)]), dtype=np.uint64)


def _hashes(letters: np.ndarray) -> np.ndarray:
    """A polynomial of each word's letters. Changing one letter changes one term."""
    return (letters * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def changed_words(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every word with one letter deleted or replaced by a later one of `alphabet`: the
    length after the change, the word's row and the changed word's polynomial."""
    length, powers = letters.shape[1], _powers(letters.shape[1])
    whole, rows = _hashes(letters), np.arange(len(letters))
    before = np.zeros(len(letters), np.uint64)
    for i in range(length):
        own = letters[:, i]
        term = own * powers[i]
        if length > 1:  # equal letters side by side give the same word: delete the first only
            some = rows if i == 0 else rows[own != letters[:, i - 1]]
            yield length - 1, some, (before + (whole - before - term) * _INVERSE)[some]
        row, letter = np.nonzero(alphabet > own[:, None])
        yield length, row, (whole - term)[row] + alphabet[letter] * powers[i]
        before = before + term


def near_words(work: WorkTables, vocabulary: DataFrame) -> DataFrame:
    """Pairs of words of `vocabulary` (`word`, `n`) that differ by one inserted, deleted or
    replaced letter, in both orders: `word`, `n`, `near`, `near_n`."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            key = np.zeros(len(coded), np.uint64)
            sizes = np.array([len(c) for c in coded])
            for length, letters in _letters(batch.column("word")):
                key[sizes == length] = mixed(_hashes(letters))
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(key.view(np.int64)),
                                   pa.array(sizes.astype(np.int32))], ["word", "n", "key", "length"])

    words = work.save(vocabulary.select("word", "n").mapInArrow(keyed, "word string, n long, key long, length int"))
    lengths = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    # A word's letters are those of its pattern, so there are at most 116.
    used = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().collect()
    alphabet = np.array(sorted(ord(r["c"]) for r in used if r["c"]), np.uint8)
    parts = -(-sum(lengths.values()) * _BITS_PER_WORD // (8 * FILTER_BYTES)) or 1
    found = None
    for part in range(parts):
        some = work.save(_passing(words.where(F.pmod("key", F.lit(parts)) == part), words, lengths, parts, alphabet))
        found = some if found is None else found.unionByName(some)
    near = words.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (found.join(near, "near_key").join(words.select("key", "word", "n"), "key")
             .where(F.levenshtein("word", "near", 1) == 1))
    order = ("word", "n", "near", "near_n")
    return pairs.select(F.inline(F.array(F.struct(*order), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _passing(held: DataFrame, words: DataFrame, lengths: dict[int, int], parts: int, alphabet: np.ndarray) -> DataFrame:
    """Changes of `words` that the filters of `held` let pass: `key`, `near_key`."""
    spark = held.sparkSession
    filters = LengthFilters({length: -(-n // parts) for length, n in lengths.items()})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = batch.column("length").to_numpy(), batch.column("key").to_numpy().view(np.uint64)
            for length in np.unique(sizes).tolist():
                block, bits = filters.place(length, keys[sizes == length])
                yield pa.record_batch([pa.array(np.full(len(block), length, np.int32)), pa.array(block.astype(np.int64)),
                                       pa.array(bits.view(np.int64))], ["length", "block", "bits"])

    blocks = (held.select("key", "length").mapInArrow(placed, "length int, block long, bits long")
              .groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))).toArrow()  # about FILTER_BYTES
    of, block, bits = (blocks.column(c).to_numpy() for c in ("length", "block", "bits"))
    for length in np.unique(of).tolist():
        filters.bits[length] = np.zeros(filters.blocks[length], np.uint64)
        filters.bits[length][block[of == length]] = bits[of == length].view(np.uint64)
    sent = spark.sparkContext.broadcast(filters)

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, letters in _letters(batch.column("word")):
                step = max(1, _PROBES // len(alphabet))
                for at in range(0, len(letters), step):
                    some = letters[at:at + step]
                    own = mixed(_hashes(some)).view(np.int64)
                    for size, row, changed in changed_words(some, alphabet):
                        keys = mixed(changed)
                        passed = np.flatnonzero(sent.value.may_hold(size, keys))
                        if len(passed):
                            yield pa.record_batch([pa.array(own[row[passed]]), pa.array(keys[passed].view(np.int64))], ["key", "near_key"])

    # The vocabulary is small beside the work on it, so it is dealt to all cores.
    spread = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return words.select("word").repartition(spread).mapInArrow(probed, "key long, near_key long")


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Every word of at least `shortest` letters that occurs at least `least` times in `docs`
    (`text`), with the word that it is probably a variant of.

    `word`; `form`, the most frequent near word (ties: the first in code-point order) if it is at
    least `times` as frequent, else null; `root`, which one reaches from form to form; `n`,
    occurrences; `n_near`, near words; `form_n`, occurrences of the form."""
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    work = WorkTables(docs.sparkSession, "spelling")
    vocabulary = work.save(count_words(docs, shortest).where(F.col("n") >= least))
    best = near_words(work, vocabulary).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    chosen = -F.col("best.less") >= times * F.col("n")
    near = work.save(best.select("word", "n_near", F.when(chosen, F.col("best.form")).alias("form"),
                                 F.when(chosen, -F.col("best.less")).alias("form_n")))
    # Each form is `times` as frequent as its variant, which bounds the way to the root.
    # Every join doubles the part of it that is known.
    most = vocabulary.agg(F.max("n")).first()[0] or least
    roots = work.save(near.where("form is not null").select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most / least, times)) + 1))):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work.save(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
