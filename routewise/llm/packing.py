"""Packing documents into training sequences of one length.

A sequence should hold whole documents where it can and little padding.  Each
task packs its own documents, block by block, so no token ever moves between
machines.  Within a block:

1. Documents longer than a sequence give up full sequences; the rest of each,
   and every shorter document, is a *piece*.
2. Pieces are counted by length class.  All combinations of at most four
   classes that fill a sequence are enumerated, and non-negative least squares
   finds how often to use each so that together they use up the histogram.
3. The counts are rounded down and carried out; the last piece of a sequence
   is the longest that still fits.
4. What is left is packed greedily.  Pieces that would leave too much padding
   are cut at the end of a sequence and go on in the next.

The last tokens of a task fill sequences of power-of-two lengths, which need no
padding.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.storage import read_table
from routewise.llm.wordpieces import default_tokenizer, encoder, read_spec

# The id that ends each document.
END_ID = 1

# Length classes to a sequence, most pieces in an enumerated combination, and
# the share of a sequence that may be padding before a piece is cut instead.
CLASSES = 32
DEPTH = 4
MAX_PADDING = 0.01

# Tokens that a task holds at once.
BLOCK_TOKENS = 4_000_000
ROWS_AT_ONCE = 500

# A stretch of a document: number of the document in its block, start, length.
Piece = tuple[int, int, int]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).sum())
    for _ in range(3 * a.shape[1]):
        gradient = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gradient.max(initial=-np.inf) <= tolerance:
            break
        free[np.argmax(gradient)] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            bad = free & (trial <= 1e-12)
            if not bad.any():
                x = trial
                break
            # Walk towards the trial solution until the first value meets zero.
            step = np.min(x[bad] / np.maximum(x[bad] - trial[bad], 1e-300))
            x = x + step * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


@lru_cache(maxsize=4)
def combinations(classes: int = CLASSES, depth: int = DEPTH) -> tuple[tuple[int, ...], ...]:
    """Combinations of at most ``depth`` length classes, longest first, that fill a sequence on average.

    Class c holds lengths of c - 1 to c shares of 1/classes of a sequence, c -
    1/2 on average, so k classes fill it when they sum to classes + k/2.
    """

    def parts(total: int, count: int, largest: int) -> Iterator[tuple[int, ...]]:
        if count == 1:
            if 1 <= total <= largest:
                yield (total,)
            return
        for first in range(min(largest, total - count + 1), 0, -1):
            for rest in parts(total - first, count - 1, first):
                yield (first, *rest)

    return tuple(x for k in range(1, depth + 1) for x in parts(classes + k // 2, k, classes))


class _Pool:
    """Pieces by length, with the longest that fits found through a bit mask of the lengths present."""

    def __init__(self, pieces: list[Piece]):
        self.of_length: dict[int, list[Piece]] = defaultdict(list)
        self.mask = 0
        for piece in pieces:
            self.of_length[piece[2]].append(piece)
            self.mask |= 1 << piece[2]

    def take(self, most: int) -> Piece | None:
        """Remove and return a longest piece of at most ``most`` tokens."""
        length = (self.mask & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        same = self.of_length[length]
        piece = same.pop()
        if not same:
            self.mask ^= 1 << length
        return piece


def pack_block(sizes: list[int], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Pack documents of the given sizes; returns full sequences and the pieces to be poured after them."""
    sequences, pieces = [], []
    for doc, size in enumerate(sizes):
        full = size - size % window
        sequences += [[(doc, at, window)] for at in range(0, full, window)]
        if size > full:
            pieces.append((doc, full, size - full))
    pool, loose = _Pool(pieces), []

    def fill(wanted: tuple[int, ...]) -> bool:
        taken, space = [], window
        for most in wanted:
            if piece := pool.take(min(most, space)):
                taken.append(piece)
                space -= piece[2]
        while space and (piece := pool.take(space)):
            taken.append(piece)
            space -= piece[2]
        if taken:
            (sequences.append if space <= MAX_PADDING * window else loose.extend)(taken)
        return bool(taken)

    width = window / CLASSES
    histogram = Counter(int(-(-piece[2] // width)) for piece in pieces)
    shapes = combinations()
    uses = np.zeros((CLASSES, len(shapes)))
    for k, shape in enumerate(shapes):
        for c in shape:
            uses[c - 1, k] += 1
    repeats = nonnegative_least_squares(uses, np.array([histogram[c] for c in range(1, CLASSES + 1)], float))
    for shape, times in zip(shapes, np.floor(repeats).astype(int)):
        for _ in range(times):
            fill(tuple(int(c * width) for c in shape[:-1]))
    while fill(()):
        pass
    return sequences, loose


def pour(pieces: list[Piece], window: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Lay pieces end to end and cut them at full sequences.

    The pieces of the final, shorter sequence are returned for the next block,
    or, with ``last``, cut into sequences of power-of-two lengths.
    """
    sequences: list[list[Piece]] = []
    left = sum(piece[2] for piece in pieces)
    current, space = [], 0
    for doc, start, length in pieces:
        while length:
            if not space:
                if left < window and not last:
                    current.append((doc, start, length))
                    left -= length
                    break
                space = window if left >= window else 1 << (left.bit_length() - 1)
                current = []
                sequences.append(current)
            part = min(length, space)
            current.append((doc, start, part))
            start, length, space, left = start + part, length - part, space - part, left - part
            if not space:
                current = []
    return sequences, current


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = END_ID) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``window`` tokens.

    Every document closes with ``end_id``; a null text is an empty one and has
    that id alone.  Returns one row for each stretch of a document in a
    sequence: ``doc_id``, ``doc_tokens`` (ids of the whole document),
    ``start`` and ``length`` (the stretch), ``sequence_id``, ``offset`` (its
    place there, without gaps) and ``ids`` (little-endian unsigned 32-bit
    integers).  Each id lies in exactly one row.  Repeated rows are packed
    each; other columns are ignored; an empty table gives no rows.
    """
    if window < CLASSES:
        raise ValueError(f"a sequence needs {CLASSES} tokens at least")
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"]

    def rows(sequences: list[list[Piece]], keys: list, texts: list[bytes], first: int, types: list) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(sequences), 2000):
            out: list[tuple] = []
            for number, sequence in enumerate(sequences[at : at + 2000], first + at):
                offset = 0
                for doc, start, length in sequence:
                    out.append((keys[doc], len(texts[doc]) // 4, start, length, number, offset, texts[doc][4 * start : 4 * (start + length)]))
                    offset += length
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)], names)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(spec.value)
        number = TaskContext.get().partitionId() << 40  # sequence ids of different tasks never meet
        keys: list = []
        texts: list[bytes] = []
        over: list[Piece] = []  # of the documents at the front of the block
        held, types = 0, None

        def close(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, keys, texts, over, held
            kept = {piece[0] for piece in over}
            sequences, loose = pack_block([0 if i in kept else len(x) // 4 for i, x in enumerate(texts)], window)
            poured, over = pour(over + loose, window, last)
            sequences += poured
            yield from rows(sequences, keys, texts, number, types)
            number += len(sequences)
            again = {doc: i for i, doc in enumerate(dict.fromkeys(piece[0] for piece in over))}
            over = [(again[doc], start, length) for doc, start, length in over]
            keys, texts = [keys[doc] for doc in again], [texts[doc] for doc in again]
            held = 0

        for whole in batches:
            types = [whole.schema.field(0).type, *[pa.int64()] * 5, pa.binary()]
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                found = [words.encode(x) + end for x in batch.column(1).to_pylist()]
                keys += batch.column(0).to_pylist()
                texts += found
                held += sum(map(len, found)) // 4
                if held >= BLOCK_TOKENS:
                    yield from close(last=False)
        if texts:
            yield from close(last=True)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(pack_task, schema)


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of a document lies, with the checksum of its ids in place of the ids."""
    return pack(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"), default_tokenizer())
