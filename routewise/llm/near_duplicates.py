"""Joining documents that share most of their word five-grams.

Every text gets a MinHash signature.  A *forest* of prefix trees holds the
signatures, each tree with the hashes in another order, and texts that share a
prefix in some tree are compared with each other.

How long a prefix has to match depends on how crowded the texts around it are.
Short prefixes find the wanted share of all pairs in few trees, but many texts
that have a passage in common share them too.  So a text's prefix is shortened
only as far as its nodes stay small.  The longer the prefix, the more trees are
searched, so that the recall is the same for each length (``trees_needed``).
Texts that stay in a crowd at the longest prefix are nearly all copies of each
other; they are compared in full, block by block.

Pairs that look alike by their signatures are verified on their whole sets of
five-grams.  Links join texts into classes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.phrase_index import words_of
from routewise.llm.storage import read_table, stored
from routewise.llm.wordpieces import Memo
from routewise.operators.components import connected
from routewise.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995

# Minimum hashes in a signature.
HASHES = 96

# Lengths of matched prefixes, from those of texts with few others around them to those of crowded ones.
DEPTHS = (4, 8)

# Most texts that share a prefix without being crowded, and about the size of a block of those that stay so.
BLOCK = 512

# Standard errors by which an estimate may miss the wanted similarity.
SLACK = 3.5

_MIX = np.random.default_rng(7).integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_TIMES = np.random.default_rng(11).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = np.random.default_rng(13).integers(0, 2**32, HASHES, dtype=np.uint32)


def trees_needed(depth: int, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Fewest trees in which pairs of ``similarity`` share a prefix of ``depth`` hashes with probability ``recall``.

    All trees order the same hashes.  Of two texts that agree in m of them,
    a tree has a common prefix with the chance of drawing only from those m.
    """
    agree = [math.comb(HASHES, m) * similarity**m * (1 - similarity) ** (HASHES - m) for m in range(HASHES + 1)]
    miss = [1 - math.comb(m, depth) / math.comb(HASHES, depth) for m in range(HASHES + 1)]
    trees = 1
    while sum(p * q**trees for p, q in zip(agree, miss)) > 1 - recall:
        trees += 1
    return trees


def forest(depth: int) -> np.ndarray:
    """The hashes that make up the prefix of each tree: one row of ``depth`` positions a tree."""
    rng, trees = np.random.default_rng(depth), trees_needed(depth)
    # Trees cut from one order have no hash in common.
    orders = [rng.permutation(HASHES)[: HASHES // depth * depth].reshape(-1, depth) for _ in range(0, trees, HASHES // depth)]
    return np.concatenate(orders)[:trees]


def _word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


# Kept as long as the process, so no more than the commonest words are worth their room.
_words = Memo(_word_hash, 100_000)


def shingles(text: str | None) -> np.ndarray:
    """The distinct five-grams of words as ascending 64-bit hashes.

    A text of fewer words is one shingle; one without words has none.
    """
    words = words_of(text)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(hashes))
    if not size:
        return hashes
    mixed = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : len(hashes) - size + 1 + k]) * _MIX[k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _MIX[-1])


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over a text's shingles."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 2000):
        np.minimum(least, (low[at : at + 2000, None] * _TIMES + _PLUS).min(axis=0), out=least)
    return least


def _sketch(docs: DataFrame) -> DataFrame:
    """Digest of each text's shingles (null without any), and one byte of each minimum hash."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                digests, marks = [], []
                for text in batch.column(1).to_pylist():
                    found = shingles(text)
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    marks.append((signature(found) >> np.uint32(8)).astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.binary()) for x in (digests, marks))], ["doc_id", "digest", "marks"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {doc_id}, digest binary, marks binary")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each piece of work, which follow each other; pieces of one row are left out."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        pieces = np.array(table["piece"].to_pylist(), object)
        starts = [0, *(np.flatnonzero(pieces[1:] != pieces[:-1]) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                yield table.slice(start, end - start)
        held = table.slice(starts[-1])  # may go on in the next batch
    if held is not None and held.num_rows > 1:
        yield held


def similar_pairs(marks: np.ndarray, blocks: np.ndarray, crowded: np.ndarray, earlier: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows whose marks agree in a share of at least ``least``.

    Rows of two different blocks are compared across the blocks only.  So that
    each pair comes up once, pairs that share a prefix in one of the
    ``earlier`` trees are left to that tree, and pairs of two crowded texts to
    the longer prefixes.
    """
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    if len(left) * len(right) <= 1000:
        agree = (marks[left][:, None] == marks[right]).sum(axis=2)
    else:
        agree = np.zeros((len(left), len(right)), np.uint8)
        for of_left, of_right in zip(marks[left].T.copy(), marks[right].T.copy()):
            agree += of_left[:, None] == of_right
    i, j = np.nonzero(agree >= least * marks.shape[1])
    a, b = left[i], right[j]
    new = ~(crowded[a] & crowded[b])
    if blocks.min() == blocks.max():
        new &= i < j
    a, b = a[new], b[new]
    for prefix in earlier:
        if not len(a):
            break
        new = (marks[a][:, prefix] != marks[b][:, prefix]).any(axis=1)
        a, b = a[new], b[new]
    return a, b


def _compare(rows: DataFrame, trees: np.ndarray) -> DataFrame:
    """Texts to verify against each other: ``piece``, ``doc_id``, its number ``at`` and those of its ``partners`` in the piece.

    ``rows`` holds the texts of each ``prefix`` and in how many blocks to
    compare them.
    """
    least = SIMILARITY - SLACK * math.sqrt(SIMILARITY * (1 - SIMILARITY) / HASHES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            piece, blocks = rows["piece"][0].as_py(), rows["block"].to_numpy()
            if piece[-8:-4] != piece[-4:] and blocks.min() == blocks.max():
                continue  # one of the two blocks is empty
            marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
            a, b = similar_pairs(marks, blocks, rows["crowded"].to_numpy(), trees[: piece[1]], least)
            if not len(a):
                continue
            used = np.union1d(a, b)
            order = np.argsort(a, kind="stable")
            ends = np.searchsorted(a[order], used, "right")
            starts = np.searchsorted(a[order], used, "left")
            partners = [b[order[x:y]].astype(np.int32) for x, y in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece] * len(used), pa.binary()), rows["doc_id"].take(pa.array(used)).combine_chunks(), pa.array(used, pa.int32()), pa.array(partners, pa.list_(pa.int32()))],
                ["piece", "doc_id", "at", "partners"],
            )

    def number(column: Column) -> Column:
        return F.unhex(F.lpad(F.hex(column), 8, "0"))

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int"))
    # A block meets each block of its group, itself included.
    met = blocked.select("*", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
    piece = F.concat("prefix", number(F.least("block", "other")), number(F.greatest("block", "other")))
    pieces = met.select(piece.alias("piece"), "doc_id", "block", "crowded", "marks").repartition("piece").sortWithinPartitions("piece")
    return pieces.mapInArrow(search, f"piece binary, doc_id {doc_id}, at int, partners array<int>")


def _prefixes(texts: DataFrame, trees: np.ndarray, step: int) -> DataFrame:
    """Each text with its prefix in each tree, which starts with the numbers of the step and the tree."""
    keys = [F.concat(F.lit(bytes([step, k])), *[F.substring("marks", int(at) + 1, 1) for at in tree]) for k, tree in enumerate(trees)]
    return texts.select("*", F.explode(F.array(*keys)).alias("prefix"))


def _propose(texts: DataFrame) -> DataFrame:
    """Texts to verify against each other, from the shortest prefixes that aren't crowded (see ``_compare``).

    A pair is compared at the first length at which one of its texts isn't
    crowded.  All nodes of that text are small, so none of them is passed over.
    """
    proposed = []
    for step, depth in enumerate([*DEPTHS, DEPTHS[0]]):
        trees = forest(depth)
        rows = _prefixes(texts, trees, step)
        large = rows.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
        large = materialize(large.select("prefix", F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks")))
        if step == len(DEPTHS) or large.isEmpty():
            rows = rows.join(large, "prefix", "left").withColumns({"n_blocks": F.coalesce("n_blocks", F.lit(1)), "crowded": F.lit(False)})
            proposed.append(stored(_compare(rows, trees), "proposed"))
            break
        crowd = stored(rows.join(large, "prefix", "left_semi").select("doc_id").distinct().withColumn("crowded", F.lit(True)), "crowd")
        marked = texts.join(crowd, "doc_id", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
        small = _prefixes(marked, trees, step).join(large, "prefix", "left_anti").withColumn("n_blocks", F.lit(1))
        proposed.append(stored(_compare(small, trees), "proposed"))
        texts = stored(texts.join(crowd, "doc_id", "left_semi"), "crowded")
    return reduce(DataFrame.union, proposed)


def verified_links(sets: list[np.ndarray], partners: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each set, and the first set of those it is linked with, directly or through others.

    Sets are linked if they are partners and their Jaccard similarity is at
    least ``SIMILARITY``.
    """
    sizes = np.array([*map(len, sets)])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    n_links, first, held = np.zeros(len(sets), np.int64), np.arange(len(sets)), np.zeros(flat.max() + 1, bool)
    for a, some in enumerate(partners):
        if not len(some):
            continue
        own = flat[starts[a] : starts[a] + sizes[a]]
        held[own] = True
        if 2 * len(some) > len(sets):
            common = np.add.reduceat(held[flat], starts, dtype=np.int64)[some]
        else:
            common = np.array([np.count_nonzero(held[flat[starts[b] : starts[b] + sizes[b]]]) for b in some])
        held[own] = False
        linked = some[common >= SIMILARITY * (sizes[a] + sizes[some] - common)]
        if len(linked):
            n_links[a] += len(linked)
            n_links[linked] += 1
            joined = np.unique(first[[a, *linked]])
            first[np.isin(first, joined)] = joined[0]
    return n_links, first


def _verify(docs: DataFrame, proposed: DataFrame) -> DataFrame:
    """Verified links of each text in each piece: their number ``n_links``, and ``b``, one text of the same class."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = [shingles(x).tobytes() for x in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches):
            numbers = rows["at"].to_numpy()
            order = np.argsort(numbers)
            rows, numbers = rows.take(pa.array(order)), numbers[order]
            found = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
            n_links, first = verified_links(found, [np.searchsorted(numbers, np.array(x, int)) for x in rows["partners"].to_pylist()])
            linked = np.flatnonzero(n_links)
            a, b = (rows["doc_id"].take(pa.array(x)).combine_chunks() for x in (linked, first[linked]))
            yield pa.RecordBatch.from_arrays([a, b, pa.array(n_links[linked])], ["a", "b", "n_links"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(proposed.select("doc_id").distinct(), "doc_id", "left_semi")
    found = stored(texts.mapInArrow(sets, f"doc_id {doc_id}, shingles binary").dropDuplicates(["doc_id"]), "shingles")
    pieces = proposed.join(found, "doc_id").select("piece", "doc_id", "at", "partners", "shingles")
    return pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(verify, f"a {doc_id}, b {doc_id}, n_links long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are copies or near copies of each other.

    Returns one row for each row of ``docs``: ``doc_id``, ``class_id`` (the
    smallest ``doc_id`` of its class), ``n_copies`` (documents with the same
    shingles, itself included) and ``n_links`` (verified links from its text to
    different texts).  Documents without words are alone in their class, as are
    those without an id, whose class is null unless a copy has one.  Of different
    texts with one id, only one is compared with others.
    """
    sketches = stored(_sketch(docs), "signatures")
    copies = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    copies = materialize(copies)
    texts = sketches.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = stored(_verify(docs, _propose(stored(texts, "texts"))), "links")
    n_links = links.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("n_links"))
    roots = connected(links.select("a", "b")).select(F.col("node").alias("first"), "root")
    classes = copies.join(roots, "first", "left").join(n_links, "first", "left")
    classes = classes.select("digest", F.coalesce("root", "first").alias("class_id"), "n_copies", "n_links")
    return sketches.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
