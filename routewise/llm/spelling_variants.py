"""Grouping misspelt and variant words around the frequent word that they are one edit from.

Two words are *near* if inserting, deleting or replacing one letter turns one
into the other.  Trying every edit of every word gives hundreds of strings a
word, almost none of which is a word of the vocabulary.  So the vocabulary is
first packed into blocked Bloom filters, one for each word length: an edit is
looked up in one 64-bit block of the filter for its own length.  Only edits
that the filter may hold are joined with the vocabulary itself, which removes
the filter's errors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.storage import stored

# Letters that words consist of; capitals of the first range are lower-cased.
LETTERS = r"A-Za-zÀ-ÿ"
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)

# Words shorter or rarer than this are left out; a form is at least RATIO times as frequent as its variant.
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5

# Filter bits for each word, and words in a filter.  A larger vocabulary is
# probed part by part, so that what is sent to every executor stays below 16 MB.
BITS_PER_WORD = 32
FILTER_WORDS = 4_000_000
# Longer words share one filter.
LONGEST_SHARD = 64

# Distinct words a task counts before it passes them on, and letters whose edits it probes at once.
HELD_WORDS = 300_000
LETTERS_AT_ONCE = 8_000

_WORD = re.compile(f"[{LETTERS}]+")
_CAPITALS = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame) -> DataFrame:
    """How often the texts hold each run of letters, with A to Z in lower case: ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def close() -> pa.RecordBatch:
            words = [x.lower() if x.isascii() else x.translate(_CAPITALS) for x in seen]
            batch = pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                seen.update(_WORD.findall(text.as_py()))
                if len(seen) > HELD_WORDS:
                    yield close()
        yield close()

    words = docs.where("text is not null").select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for a letter at a place; a word's hash is the XOR of its letters' numbers."""
    x = (place << np.uint64(21)) + letter + np.uint64(1)
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Words:
    """Words laid end to end, with the hashes of the words and of their edits."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.lengths = np.array([len(x) for x in words], np.int64)
        ends = np.cumsum(self.lengths)
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.letters)) - (ends - self.lengths)[self.word]
        self.own = _mixed(self.place.astype(np.uint64), self.letters)
        self._before = self._sums(self.own)
        self.hashes = self._before[ends] ^ self._before[ends - self.lengths]
        self._ends = ends

    @staticmethod
    def _sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(values)])

    def without_letter(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word without its letter at each place, and whether the edit isn't one already made a place earlier."""
        moved = self._sums(_mixed(np.maximum(self.place, 1).astype(np.uint64) - np.uint64(1), self.letters))
        at, start, end = np.arange(len(self.letters)), (self._ends - self.lengths)[self.word], self._ends[self.word]
        hashes = self._before[at] ^ self._before[start] ^ moved[end] ^ moved[at + 1]
        return hashes, (self.place == 0) | (self.letters != np.roll(self.letters, 1))


class Filters:
    """Blocked Bloom filters, one for each word length, laid end to end."""

    def __init__(self, sizes: dict[int, int]):
        """``sizes`` has the number of words of each length."""
        self.blocks = np.zeros(LONGEST_SHARD + 1, np.uint64)
        for length, n in sizes.items():
            self.blocks[length] = -(-n * BITS_PER_WORD // 64)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.bits = np.zeros(int(self.blocks.sum()), np.uint64)

    def place(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word and the six bits that it sets there."""
        shard = np.minimum(lengths, LONGEST_SHARD)
        blocks = self.first[shard] + (hashes >> np.uint64(36)) % np.maximum(self.blocks[shard], np.uint64(1))
        bits = np.zeros_like(hashes)
        for k in range(6):
            bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
        return blocks, bits

    def may_hold(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        blocks, bits = self.place(hashes, lengths)
        known = self.blocks[np.minimum(lengths, LONGEST_SHARD)] > 0
        return known & (self.bits[np.where(known, blocks, 0).astype(np.int64)] & bits == bits)


def build_filters(vocabulary: DataFrame) -> Filters:
    """Pack the words into filters: tasks place them, and Spark joins the bits of each block."""
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("shard")
    filters = Filters({r.shard: r["count"] for r in vocabulary.groupBy(shard).count().collect()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in filters.place(words.hashes, words.lengths)], ["block", "bits"])

    blocks = vocabulary.select("word").mapInArrow(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.bits[blocks["block"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return filters


def edits(words: list[str], filters: Filters) -> Iterator[tuple[int, str]]:
    """Edits of the words that the filters may hold, each with its word's number.

    Only deletions and replacements by a later letter are tried.  An insertion
    is the deletion of the longer word, and an earlier letter is the
    replacement of the other word, so every pair of words is found once.
    """
    laid = Words(words)
    hashes, new = laid.without_letter()
    for k in np.flatnonzero(new & filters.may_hold(hashes, laid.lengths[laid.word] - 1)).tolist():
        word, at = int(laid.word[k]), int(laid.place[k])
        yield word, words[word][:at] + words[word][at + 1 :]
    rest = laid.hashes[laid.word] ^ laid.own
    for start in range(0, len(rest), LETTERS_AT_ONCE):
        part = slice(start, start + LETTERS_AT_ONCE)
        k, letter = np.nonzero(ALPHABET > laid.letters[part][:, None])
        k += start
        hashes = rest[k] ^ _mixed(laid.place[k].astype(np.uint64), ALPHABET[letter])
        found = filters.may_hold(hashes, laid.lengths[laid.word[k]])
        for k, letter in zip(k[found].tolist(), letter[found].tolist()):
            word, at = int(laid.word[k]), int(laid.place[k])
            yield word, words[word][:at] + chr(ALPHABET[letter]) + words[word][at + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that are one edit apart, once each: ``word``, ``n``, ``near``, ``near_n``."""
    spark = vocabulary.sparkSession
    parts = max(1, -(-vocabulary.count() // FILTER_WORDS))
    found = None
    for part in range(parts):
        filters = spark.sparkContext.broadcast(build_filters(vocabulary.where(F.crc32("word") % parts == part)))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 1000):
                    batch = whole.slice(at, 1000)
                    rows = list(edits(batch.column(0).to_pylist(), filters.value))
                    own = batch.take(pa.array([k for k, _ in rows], pa.int64()))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array([x for _, x in rows], pa.string())], ["word", "n", "near"])

        positives = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        found = positives if found is None else found.union(positives)
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: ``word``, ``root``.  Every pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the spelling variants among the words of all texts.

    Words have ``MIN_LENGTH`` letters and ``MIN_COUNT`` occurrences at least.
    Returns one row for each: ``word``; ``form``, its most frequent near word
    if that is ``RATIO`` times as frequent (ties: the smallest), else null;
    ``root``, the last word that following the forms leads to, the word itself
    if it has none; ``n`` (occurrences); ``n_near`` (near words); ``form_n``.

    Null and empty texts have no words; repeated rows count each; columns other
    than ``text`` are ignored; no words give no rows.
    """
    vocabulary = stored(word_counts(docs).where((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LENGTH)), "vocabulary")
    pairs = near_words(vocabulary)
    one_way = F.struct("word", "n", "near", "near_n")
    other_way = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    each = pairs.select(F.inline(F.array(one_way, other_way)))
    best = each.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("top"), F.first("n").alias("n"))
    frequent = -F.col("top.col1") >= RATIO * F.col("n")
    near = stored(best.select("word", "n_near", F.when(frequent, F.col("top.near")).alias("form"), F.when(frequent, -F.col("top.col1")).alias("form_n")), "near-words")
    roots = _roots(near.where("form is not null"))
    whole = vocabulary.join(near, "word", "left").join(roots, "word", "left")
    return whole.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
