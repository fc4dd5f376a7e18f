"""Token counts without token ids.

Byte-pair merging replaces two neighbouring symbols by one, so a piece of text
has as many tokens as it had symbols less the merges made in it.  The merging
keeps the symbols in a linked list and the candidate pairs in a heap ordered by
merge rank, which costs O(n log n) for a piece of n symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.storage import read_table
from routewise.llm.wordpieces import Memo, WordPieces, default_tokenizer, read_spec, split_words

# Rows turned into Python strings at a time.
ROWS_AT_ONCE = 500


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once no neighbouring pair has a merge rank."""
    size = len(symbols)
    after = [*range(1, size), -1]
    before = [*range(-1, size - 1)]
    symbols = list(symbols)
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, i, (left, right) = heappop(heap)
        j = after[i]
        if j < 0 or symbols[i] != left or symbols[j] != right:
            continue  # one of the two symbols has been merged meanwhile
        merges += 1
        symbols[i], symbols[j] = left + right, ""
        after[i] = k = after[j]
        if k >= 0:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heappush(heap, (ranks[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heappush(heap, (ranks[pair], h, pair))
    return size - merges


class TokenCounter:
    """Counts the tokens of texts, remembering the counts of words."""

    def __init__(self, spec: str):
        self._splitter = WordPieces(spec)
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(self._splitter.model["merges"])}
        self._end = self._splitter.model["end_of_word_suffix"] or ""
        self._of_piece = Memo(self._piece)
        self._of_word = Memo(self._word)

    def _piece(self, piece: str) -> int:
        if piece in self._splitter.special:
            return 1
        return merged_length([*piece[:-1], piece[-1] + self._end], self._ranks)

    def _word(self, word: str) -> int:
        return sum(self._of_piece[x] for x in self._splitter.pieces(word))

    def count(self, text: str | None) -> int:
        return sum(map(self._of_word.__getitem__, split_words(text or "")))


@lru_cache(maxsize=2)
def _counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def token_counts(docs: DataFrame, tokenizer: str, max_tokens: int = 2048) -> DataFrame:
    """Count the tokens of every text.

    Returns ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``max_tokens``), one row for each row of
    ``docs``.  A null text counts as an empty one: no bytes, no tokens.
    Repeated rows are counted each; other columns are ignored.  ``tokenizer``
    is the path of a word-level ``tokenizers`` file.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = batch.column(1)
                n_bytes = pc.fill_null(pc.cast(pc.binary_length(texts), pa.int64()), 0)
                n_tokens = pa.array([counter.count(x) for x in texts.to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    counts = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {doc_id}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents against a context of 2,048 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"), default_tokenizer())
