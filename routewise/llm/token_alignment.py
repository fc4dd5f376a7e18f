"""Which tokens of two tokenizers stand for each other.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text falls into *groups*, and every token of the first tokenizer in a
group is *linked* to every token of the second one there.  A pair of token ids
counts as often as documents hold it linked.  The best partner of an id of the
first tokenizer is the one with the highest count.

Counting is an external merge:

1. Tasks encode documents block by block.  A block's pairs and the number of
   its documents that hold them are one sorted list, cut by the first id's
   radix into compressed runs.
2. For each radix, a heap merges the runs of all blocks, a batch at a time.
   They are ordered by the first id, so its highest count is known as soon as
   the merge has passed it.
3. The totals then meet each run once more, which sends the counts of its pairs
   back to the documents of its block.

No task holds more than the pairs of one block, or the distinct pairs of one
radix; both are bounded however large the corpus and however common a token.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from routewise.llm.storage import read_table, stored
from routewise.llm.wordpieces import _byte_letters

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Parts that pairs are dealt to, by the remainder of the first id.
RADICES = 128
# Tokens of a block, runs merged at a time, words remembered, and texts encoded together.
BLOCK_TOKENS = 2_000_000
FAN_IN = 64
MEMO_WORDS = 400_000
ROWS_AT_ONCE = 500
# Groups with more links than this are counted by distinct ids, not link by link.
MANY_LINKS = 4096

# White space that isn't a single space between two words; both tokenizers may join it to its neighbours.
_LOOSE_SPACE = re.compile(r" \s|\s\Z")
# Characters whose classes are the same in every version of Unicode that the libraries know.
_PLAIN = re.compile(r"[\x00-\u024f]*")
# How byte-level tokenizers split a text before they merge.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class PairEncoder:
    """Encodes texts, with a space before each, by both tokenizers.

    No token of either reaches over a single space into the next word, so a
    text's tokens are those of its words.  Words repeat: new ones are encoded
    together, and their tokens are remembered.
    """

    def __init__(self, byte_spec: str, piece_model: bytes):
        self._bytes = Tokenizer.from_str(byte_spec)
        self._bytes.encode_special_tokens = True
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        byte_of = {letter: byte for byte, letter in _byte_letters().items()}
        special = self._bytes.get_added_tokens_decoder()
        self.left = [b""] * self._bytes.get_vocab_size()
        for token, k in self._bytes.get_vocab().items():
            self.left[k] = token.encode() if k in special else bytes(byte_of[x] for x in token)
        self._fast = self._ranked(json.loads(byte_spec), special)
        self.right = []
        for k in range(self._pieces.get_piece_size()):
            piece = self._pieces.id_to_piece(k)
            byte = _BYTE_PIECE.fullmatch(piece)
            self.right.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        whole = all("▁" not in self._pieces.id_to_piece(k).lstrip("▁") for k in range(len(self.right)))
        self._loose = _LOOSE_SPACE if whole else re.compile("")
        self._of_word: dict[str, tuple[bytes, bytes] | None] = {}

    def _ranked(self, spec: dict, special: dict) -> tiktoken.Encoding | None:
        """The same tokenizer for a faster library, if ids follow the order of merges and the split is the usual one."""
        steps = spec["pre_tokenizer"]
        merged = ["".join(x) if isinstance(x, list) else x.replace(" ", "") for x in spec["model"]["merges"]]
        ids = [spec["model"]["vocab"][x] for x in merged]
        if spec["normalizer"] or steps["type"] != "ByteLevel" or not steps["use_regex"] or ids != sorted(ids) or len({*ids}) != len(ids):
            return None
        ranks = {token: k for k, token in enumerate(self.left) if k not in special}
        return tiktoken.Encoding("ranked", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids by both tokenizers as 32-bit integers; None for a text that either doesn't give back byte by byte."""
        found = []
        for text, right in zip(texts, self._pieces.encode(texts, num_threads=1)):
            spaced = " " + text
            if self._fast and _PLAIN.fullmatch(text):
                left = self._fast.encode_ordinary(spaced)
            else:
                left = self._bytes.encode(spaced, add_special_tokens=False).ids
            same = b"".join([self.left[x] for x in left]) == b"".join([self.right[x] for x in right]) == spaced.encode()
            found.append((array("I", left).tobytes(), array("I", right).tobytes()) if same else None)
        return found

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of each text by both tokenizers; none for a null or empty text and for one that either alters."""
        words = [text.split(" ") if text and not self._loose.search(" " + text) else None for text in texts]
        if len(self._of_word) > MEMO_WORDS:
            self._of_word = {}
        new = list({x for split in words if split for x in split}.difference(self._of_word))
        self._of_word.update(zip(new, self._encode(new)))
        found = []
        for text, split in zip(texts, words):
            tokens = [self._of_word[x] for x in split] if split else self._encode([text]) if text else []
            found.append((b"", b"") if None in tokens else (b"".join([x for x, _ in tokens]), b"".join([x for _, x in tokens])))
        return found


class Aligner:
    """Groups, links and pairs of a block of encoded documents."""

    def __init__(self, encoder: PairEncoder):
        self.sizes = [np.array([len(x) for x in side], np.int64) for side in (encoder.left, encoder.right)]
        left, self.width = len(encoder.left), len(encoder.right)
        # A pair's key orders pairs by radix, then first id, then second id.
        self.per_radix = -(-left // RADICES) * self.width
        ids = np.arange(left, dtype=np.int64)
        self.place = ids % RADICES * self.per_radix + ids // RADICES * self.width
        # Text of an id for the digest: after another of its side, first of its side, with the group's separator.
        numbers = [[str(k) for k in range(len(side))] for side in (encoder.left, encoder.right)]
        self.words = [f"{mark}{x}" for side, first in zip(numbers, ";|") for mark in ("," + first) for x in side]
        self.base = [0, 2 * left]

    def align(self, texts: list[tuple[bytes, bytes]]) -> tuple[dict, np.ndarray, np.ndarray]:
        """Per document its numbers, digest and pairs; the block's distinct pairs and how many documents hold each."""
        ids = [np.frombuffer(b"".join([x[side] for x in texts]), "<u4").astype(np.int64) for side in (0, 1)]
        counts = [np.array([len(x[side]) // 4 for x in texts], np.int64) for side in (0, 1)]
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, ids)]
        closes = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        group = [np.cumsum(x) - x for x in closes]
        n_groups = int(closes[0].sum())
        members = [np.bincount(x, minlength=n_groups) for x in group]
        first = [np.cumsum(x) - x for x in members]
        # The groups' documents: the group that a document's last token closes is its last.
        last = np.cumsum(closes[0])[np.cumsum(counts[0])[counts[0] > 0] - 1] if n_groups else np.zeros(0, np.int64)
        groups_of = np.zeros(len(texts), np.int64)
        groups_of[counts[0] > 0] = np.diff(last, prepend=0)
        doc_of_group = np.repeat(np.arange(len(texts)), groups_of)
        links = members[0] * members[1]
        n_links = np.bincount(doc_of_group, links, len(texts)).astype(np.int64)

        keys, times = self._links(ids, group, members, first, links, doc_of_group)
        space = RADICES * self.per_radix
        docs, pairs = keys // space, keys % space
        distinct, number, holders = np.unique(pairs, return_inverse=True, return_counts=True)
        at = np.searchsorted(docs, np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(x.astype(np.int32))) for x in (number, times)]
        digests = self._digests(ids, group, members, first, np.cumsum(counts[0] + counts[1]))
        columns = {"n_a": counts[0], "n_b": counts[1], "n_groups": groups_of, "n_links": n_links, "groups_sha256": digests, "pairs": lists[0], "times": lists[1]}
        return columns, distinct, holders

    def _links(self, ids, group, members, first, links, doc_of_group) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (document, pair) keys in order, and how many links each has."""
        space = RADICES * self.per_radix
        few = links <= MANY_LINKS
        partners = np.where(few[group[0]], members[1][group[0]], 0)
        left = np.repeat(np.arange(len(ids[0])), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[1][group[0][left]]
        keys = doc_of_group[group[0][left]] * space + self.place[ids[0][left]] + ids[1][right]
        keys, times = np.unique(keys, return_counts=True)
        more_keys, more_times = [keys], [times]
        for g in np.flatnonzero(~few):
            (a, n_a), (b, n_b) = (np.unique(x[f[g] : f[g] + m[g]], return_counts=True) for x, f, m in zip(ids, first, members))
            more_keys.append((doc_of_group[g] * space + self.place[a][:, None] + b).ravel())
            more_times.append((n_a[:, None] * n_b).ravel())
        if len(more_keys) > 1:
            keys, where = np.unique(np.concatenate(more_keys), return_inverse=True)
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, where, np.concatenate(more_times))
            times = sums
        return keys, times

    def _digests(self, ids, group, members, first, ends) -> list[str]:
        """Checksum of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side in (0, 1):
            # Tokens of the other side that come before: those of earlier groups, and for the second side also its own group's.
            before = first[1 - side][group[side]] + (members[0][group[side]] if side else 0)
            tokens = np.arange(len(ids[side]))
            opens = tokens == first[side][group[side]]
            order[tokens + before] = self.base[side] + opens * len(self.sizes[side]) + ids[side]
        words, found, start = self.words, [], 0
        for end in ends.tolist():
            text = "".join([words[x] for x in order[start:end].tolist()])
            found.append(hashlib.sha256(text[1:].encode()).hexdigest() if text else "")
            start = end
        return found


@lru_cache(maxsize=1)
def _aligner(byte_spec: str, piece_model: bytes) -> tuple[PairEncoder, Aligner]:
    """One encoder per process, kept with its remembered words from task to task."""
    encoder = PairEncoder(byte_spec, piece_model)
    return encoder, Aligner(encoder)


def write_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Pack sorted keys, as differences, and a count for each."""
    steps = np.diff(keys, prepend=0).astype("<i8")
    return zstandard.compress(steps.tobytes() + counts.astype("<i8").tobytes(), 3)


def read_run(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zstandard.decompress(run), "<i8").reshape(2, -1)
    return np.cumsum(steps), counts


def merge_runs(runs: list[bytes]) -> bytes:
    """Merge sorted runs into one in which equal keys are one key with the sum of their counts."""
    streams = [zip(*(x.tolist() for x in read_run(run))) for run in runs]
    totals = [(key, sum(n for _, n in same)) for key, same in groupby(merge(*streams), itemgetter(0))]
    keys, counts = np.array(totals, np.int64).reshape(-1, 2).T
    return write_run(keys, counts)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each radix, which arrive together, into one run of totals."""

    def close(radix: int, runs: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([radix], pa.int32()), pa.array([merge_runs(runs)], pa.binary())], ["radix", "run"])

    current, runs = None, []
    for batch in batches:
        for radix, run in zip(*(x.to_pylist() for x in batch.columns)):
            if radix != current:
                if runs:
                    yield close(current, runs)
                current, runs = radix, []
            runs.append(run)
            if len(runs) == FAN_IN:
                runs = [merge_runs(runs)]
    if runs:
        yield close(current, runs)


def _encode_blocks(byte_spec, piece_model, doc_id_type: pa.DataType | None = None):
    """The task that encodes documents: a row for each of them, and rows with the runs of each block."""
    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times", "radix", "first", "run"]
    types = [pa.int64(), None, *[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int32())] * 2, pa.int32(), pa.int32(), pa.binary()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, aligner = _aligner(byte_spec.value, piece_model.value)
        block = TaskContext.get().partitionId() << 32  # blocks of different tasks never meet
        keys: list = []
        texts: list[tuple[bytes, bytes]] = []
        held = 0

        def rows(size: int, columns: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(columns[n], t) if n in columns and not isinstance(columns[n], pa.Array) else columns.get(n, pa.nulls(size, t)) for n, t in zip(names, types)], names)

        def close() -> Iterator[pa.RecordBatch]:
            columns, distinct, holders = aligner.align(texts)
            whole = rows(len(keys), columns | {"block": np.full(len(keys), block), "doc_id": keys})
            yield from (whole.slice(at, 500) for at in range(0, len(keys), 500))
            cuts = np.searchsorted(distinct, np.arange(RADICES + 1) * aligner.per_radix).tolist()
            parts = [(r, a, write_run(distinct[a:b], holders[a:b])) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            if parts:
                radix, first, run = zip(*parts)
                yield rows(len(parts), {"block": np.full(len(parts), block), "radix": radix, "first": first, "run": run})

        for whole in batches:
            types[1] = whole.schema.field(0).type
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                found = encoder.encode(batch.column(1).to_pylist())
                keys += batch.column(0).to_pylist()
                texts += found
                held += sum(len(x) // 4 for x, _ in found)
                if held >= BLOCK_TOKENS or len(keys) >= BLOCK_TOKENS // 20:
                    yield from close()
                    block, held = block + 1, 0
                    keys.clear()
                    texts.clear()
        if keys:
            yield from close()

    return encode


def _answers(width: int):
    """The task that meets a radix's totals first and then answers each of its runs from them."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = best = None
        for batch in batches:
            out = []
            for block, first, run in zip(*(x.to_pylist() for x in batch.columns[1:])):
                if block is None:
                    keys, counts = read_run(run)
                    side = keys // width
                    starts = np.flatnonzero(np.diff(side, prepend=-1))
                    highest = np.maximum.reduceat(counts, starts)
                    best = counts == np.repeat(highest, np.diff(starts, append=len(keys)))
                    continue
                at = np.searchsorted(keys, read_run(run)[0])
                # The count, and as its sign whether it is the highest of the first id.
                out.append((block, first, np.where(best[at], -counts[at], counts[at])))
            if out:
                block, first, found = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(first, pa.int32()), pa.array(found, pa.list_(pa.int64()))], ["block", "first", "counts"])

    return answer


RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each document's counts; a block's counts arrive before its documents."""
    current, parts, counts = None, [], None
    for batch in batches:
        n_best, count_sum, kept = [], [], []
        column = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
        firsts = column["first"].to_pylist()
        for k, (block, first) in enumerate(zip(column["block"].to_pylist(), firsts)):
            if block != current:
                current, parts, counts = block, [], None
            if first is not None:
                parts.append(np.asarray(column["counts"][k].values))
                continue
            if counts is None:
                counts = np.concatenate(parts) if parts else np.zeros(0, np.int64)
            found = counts[np.asarray(column["pairs"][k].values)]
            times = np.asarray(column["times"][k].values).astype(np.int64)
            n_best.append(int(times[found < 0].sum()))
            count_sum.append(int((np.abs(found) * times).sum()))
            kept.append(k)
        if kept:
            rows = batch.take(pa.array(kept))
            results = {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
            yield pa.RecordBatch.from_arrays([results[n] if n in results else rows.column(n) for n in RESULT], RESULT)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    ``byte_tokenizer`` is the path of a byte-level ``tokenizers`` file, whose
    tokens are side a, and ``piece_tokenizer`` that of a ``sentencepiece``
    model, side b.  Returns one row for each row of ``docs``: ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (linked pairs of
    token occurrences), ``n_best`` (those whose count is the highest of their a
    id, ties included), ``count_sum`` (their counts added up) and
    ``groups_sha256`` (checksum of the groups' ids, empty without tokens).

    A text that is null or empty, or that either tokenizer alters, has no
    tokens.  Repeated rows count as documents of their own; other columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(byte_tokenizer, encoding="utf-8") as file:
        byte_spec = spark.sparkContext.broadcast(file.read())
    with open(piece_tokenizer, "rb") as file:
        piece_model = spark.sparkContext.broadcast(file.read())
    width = sentencepiece.SentencePieceProcessor(model_proto=piece_model.value).get_piece_size()
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"block long, doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<int>, times array<int>, radix int, first int, run binary"
    )
    encoded = stored(docs.select("doc_id", "text").mapInArrow(_encode_blocks(byte_spec, piece_model), schema), "aligned")
    runs = encoded.where("radix is not null").select("radix", "block", "first", "run")
    totals = stored(
        runs.select("radix", "run").repartition("radix").sortWithinPartitions("radix").mapInArrow(_totals, "radix int, run binary"),
        "pair-totals",
    )
    both = runs.unionByName(totals, allowMissingColumns=True).select("radix", "block", "first", "run")
    answers = (
        both.repartition("radix")
        .sortWithinPartitions("radix", F.col("block").asc_nulls_first())
        .mapInArrow(_answers(width), "block long, first int, counts array<long>")
    )
    rows = encoded.where("radix is null").drop("radix", "first", "run").unionByName(answers, allowMissingColumns=True)
    results = f"doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.repartition("block").sortWithinPartitions("block", F.col("first").asc_nulls_last()).mapInArrow(_apply, results)


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the piece tokens of all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
