"""Finding toxic documents, and the sentences that make them so, from labels of whole documents.

A document is a bag of sentences.  Each sentence is toxic with a probability
given by a logistic model over hashed word features, and a document is toxic if
at least one of its sentences is (noisy-or).  Labels exist for documents only;
training through the noisy-or assigns the blame to sentences by itself.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.storage import fitting, read_table
from routewise.llm.wordpieces import Memo

# Most labelled documents, and most characters of their texts, that the model is fitted on.
TRAINING_DOCS = 8_000
TRAINING_CHARS = 40_000_000

# Hashed features, and the word beginnings that count as features besides whole
# words, so that inflected forms share weights.
BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)

THRESHOLD = 0.3
EPOCHS = 60

_SENTENCE = re.compile(r"[.!?\n]+")
_OUTER = re.compile(r"^[\W_]+|[\W_]+$")


def features(word: str) -> list[int]:
    """Feature numbers of a word: itself and its beginnings, without outer punctuation."""
    word = _OUTER.sub("", word)
    if len(word) < 3:
        return []
    parts = [f"={word}", *(word[:k] for k in BEGINNINGS if len(word) >= k)]
    return [zlib.crc32(x.encode()) % BUCKETS for x in parts]


def sentences(text: str | None) -> list[str]:
    return [x for x in _SENTENCE.split((text or "").lower()) if x and not x.isspace()]


class SentenceModel:
    """Log-odds that a sentence is toxic: a bias and the sum of its words' weights.

    A sentence without any weighted word isn't suspected at all, so that long
    texts gather no suspicion from their length.
    """

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias
        # The remembered words don't refer to the model, so a process frees both as soon as it drops the model.
        self._of_word = Memo(lambda word: sum(weights.get(k, 0.0) for k in features(word)))

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias)

    def sentence_scores(self, text: str | None) -> np.ndarray:
        of = self._of_word.__getitem__
        odds = np.array([sum(map(of, {*x.split()})) for x in sentences(text)], float)
        return np.where(odds == 0, 0.0, 1 / (1 + np.exp(-np.clip(odds + self.bias, -30, 30))))

    def score(self, text: str | None) -> float:
        """Probability that at least one sentence is toxic; 0 without sentences."""
        return float(-np.expm1(np.log1p(-np.minimum(self.sentence_scores(text), 1 - 1e-12)).sum()))


def fit(texts: list[str], labels: list[int]) -> SentenceModel:
    """Train sentence weights so that the noisy-or over sentences explains the documents' labels.

    Without both a toxic and a clean example there is nothing to learn, and no
    sentence is suspected.
    """
    y = np.array(labels, float)
    if not 0 < y.sum() < len(y):
        return SentenceModel({}, 0.0)
    memo = Memo(lambda word: np.array(features(word), np.int32), 100_000)
    nothing = np.zeros(0, np.int32)
    n_docs, n_toxic = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
    for text, toxic in zip(texts, labels):
        found = np.unique(np.concatenate([nothing, *(memo[word] for word in {*" ".join(sentences(text)).split()})]))
        n_docs[found] += 1
        n_toxic[found] += toxic
    # A feature of fewer than three documents says nothing about others, nor
    # does one that toxic documents hold no more often than others do.
    useful = (n_docs >= 3) & (n_toxic > 2 * y.mean() * n_docs)
    of_doc, columns, lengths = array("i"), array("i"), array("i")
    for doc, text in enumerate(texts):
        for sentence in sentences(text):
            found = np.concatenate([nothing, *(memo[word] for word in {*sentence.split()})])
            found = found[useful[found]]
            if len(found):
                of_doc.append(doc)
                columns.extend(found.tolist())
                lengths.append(len(found))
    if not lengths:
        return SentenceModel({}, 0.0)
    of_doc, lengths = np.array(of_doc), np.array(lengths)
    of_sentence = np.repeat(np.arange(len(lengths)), lengths)
    used, flat = np.unique(np.array(columns), return_inverse=True)
    w, speed = np.zeros(len(used)), np.full(len(used), 1e-8)
    bias, bias_speed = float(np.log(y.mean() / max(1.0, len(lengths) / len(y)))), 1e-8
    for _ in range(EPOCHS):
        z = bias + np.bincount(of_sentence, w[flat], len(lengths))
        p = np.clip(1 / (1 + np.exp(-np.clip(z, -30, 30))), 1e-12, 1 - 1e-9)
        toxic = np.clip(-np.expm1(np.bincount(of_doc, np.log1p(-p), len(y))), 1e-9, 1)
        slope = p * np.where(y == 1, (1 - toxic) / toxic, -1.0)[of_doc]
        gradient = np.bincount(flat, slope[of_sentence], len(used)) - 0.05 * w
        speed += gradient**2
        w += 0.5 * gradient / np.sqrt(speed)
        bias_speed += slope.sum() ** 2
        bias += 0.3 * slope.sum() / np.sqrt(bias_speed)
    return SentenceModel({int(k): float(x) for k, x in zip(used, w) if abs(x) > 1e-3}, bias)


def _remainder() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4


def train(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit the model on a bounded sample of labelled documents, without the held-out quarter.

    The sample takes documents in the order of a hash of their ids, at most
    ``TRAINING_DOCS``, and passes over those that would take it over
    ``TRAINING_CHARS`` characters.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (_remainder() != 2)).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_DOCS)
    # Only ids and lengths compete for the sample; the texts of those chosen follow.
    lengths = docs.select("doc_id", F.length("text").alias("n")).join(F.broadcast(chosen), "doc_id")
    lengths = lengths.groupBy("doc_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).orderBy(F.xxhash64("doc_id")).collect()
    fit_in = [(lengths[k].doc_id,) for k in fitting([row.n for row in lengths], TRAINING_CHARS)]
    ids = docs.sparkSession.createDataFrame(fit_in, known.select("doc_id").schema)
    chosen = chosen.join(F.broadcast(ids), "doc_id", "left_semi")
    texts, marks = [], []
    for row in docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toLocalIterator():
        texts.append(row.text)
        marks.append(int(row.toxic))
    return fit(texts, marks)


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score every text.

    Returns ``doc_id``, ``held_out`` (never learnt from), ``score``,
    ``predicted`` (1 from ``THRESHOLD`` on) and ``worst_sentence``, the number
    of the likeliest offending sentence (null without one).  Null and empty
    texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                each = [shared.value.sentence_scores(x) for x in batch.column(1).to_pylist()]
                scores = [float(-np.expm1(np.log1p(-np.minimum(p, 1 - 1e-12)).sum())) for p in each]
                worst = [int(p.argmax()) if len(p) else None for p in each]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(worst, pa.int32())], ["doc_id", "score", "worst_sentence"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_id}, score double, worst_sentence int")
    held_out = F.coalesce(_remainder() == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "worst_sentence")


def keep_clean(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``THRESHOLD``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                yield batch.filter(pa.array([shared.value.score(x) < THRESHOLD for x in batch.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train(docs, read_table(spark, data_dir, "labels")))
