"""Language identification by rank-order profiles of letter sequences.

A profile lists the most frequent n-grams of a text, most frequent first.  The
n-grams are those of its words, with a mark at both ends.  A document speaks
the language whose profile is the least out of place: the sum, over the
document's n-grams, of how far each one's rank is from its rank in the profile.

N-grams have up to three characters, so each fits a 64-bit integer and a text's
n-grams are counted by sorting numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.storage import read_table

# N-grams in a profile.
RANKS = 400
UNKNOWN = "und"

# The character before and after a word, and the bits of a character.
MARK = 1
BITS = 21

# Characters counted at a time, and n-grams that a task holds while it learns.
PART_CHARS = 500_000
HELD_GRAMS = 2_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(k).isalpha() for k in range(0x110000)])


def _parts(text: str) -> Iterator[str]:
    """A long text in pieces that end between words, if it has blanks."""
    start = 0
    while start < len(text):
        end = start + PART_CHARS
        if end < len(text):
            blank = text.rfind(" ", start, end)
            end = blank if blank > start else end
        yield text[start:end]
        start = end


def _grams(text: str) -> np.ndarray:
    """All n-grams of a text's words as numbers."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = np.concatenate([[MARK], np.where(_letters()[codes], codes, MARK), [MARK]])
    # One mark between two words, however many other characters stand there.
    codes = codes[np.concatenate([[True], (codes[1:] != MARK) | (codes[:-1] != MARK)])]
    if len(codes) < 2:
        return codes[:0]
    two = codes[:-1] << BITS | codes[1:]
    inside = codes[1:-1] != MARK
    return np.concatenate([codes[codes != MARK], two, (two[:-1] << BITS | codes[2:])[inside]])


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its counts."""
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, counts, len(keys)).astype(np.int64)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, in order, and how often it has each."""
    found = [np.unique(_grams(part), return_counts=True) for part in _parts(text or "")]
    if len(found) == 1:
        return found[0]
    keys, counts = ([x[k] for x in found] for k in (0, 1))
    return add_up(np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts]))


def language_counts(docs: DataFrame) -> DataFrame:
    """How often each language's texts hold each n-gram: ``lang``, ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = defaultdict(list)
        size = 0

        def close() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                keys, counts = add_up(*(np.concatenate(x) for x in zip(*found)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[lang].append(gram_counts(text.as_py()))
                size += len(held[lang][-1][0])
                if size > HELD_GRAMS:
                    yield from close()
                    size = 0
        yield from close()

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> dict[str, list[int]]:
    """The profile of each ``lang`` of the given documents, learnt from all their texts.

    Only the profiles reach Spark's driver: ``RANKS`` n-grams for each language.
    Equally frequent n-grams: the shorter first, then by code points.  Rows
    without ``lang`` or ``text`` teach nothing.
    """
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = language_counts(docs).withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= RANKS)
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Classifier:
    """Compares texts with language profiles."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self._keys = np.unique(np.array([x for profile in profiles.values() for x in profile], np.int64))
        # Rank of each n-gram in each language; the last row stands for n-grams that no profile has.
        self._ranks = np.full((len(self._keys) + 1, len(self.languages)), -1, np.int64)
        for column, lang in enumerate(self.languages):
            self._ranks[np.searchsorted(self._keys, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The closest language and its closeness, from 0 (no n-gram in common) to 1 (the same ranks)."""
        keys, counts = gram_counts(text)
        if not len(keys) or not self.languages:
            return UNKNOWN, 0.0
        top = keys[np.argsort(-counts, kind="stable")[:RANKS]]
        at = np.minimum(np.searchsorted(self._keys, top), len(self._keys) - 1)
        ranks = self._ranks[np.where(self._keys[at] == top, at, len(self._keys))]
        distance = np.where(ranks < 0, RANKS, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(distance))
        return self.languages[best], 1 - float(distance[best]) / (RANKS * len(top))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Predict the language of every text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (closeness to that
    language's profile, from 0 to 1), one row for each row of ``docs``.  A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    if there are no profiles.  Equally close languages: the first by name.
    Repeated rows are predicted each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(shared.value)
        for batch in batches:
            found = [classifier.classify(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {doc_id}, lang_pred string, score double")


def held_out() -> F.Column:
    """A third of the documents, by the checksum of their id; they test the profiles and never teach them."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn language profiles from two thirds of the documents and predict the language of all."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
