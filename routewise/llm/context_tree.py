"""Scoring text with context-tree weighting over bytes.

The model predicts a word byte by byte, and a byte bit by bit from its highest.
The context of a byte is the ``DEPTH`` bytes before it, as far back as the last
``REACH`` bytes of the word before its own.
At every depth a Krichevsky-Trofimov estimate counts the bits that followed the
same last bytes, and context-tree weighting mixes the estimates of all depths
by how well each explains the training text.

Only the first bytes of a word, its *head*, have the word before in their
context.  So a word's probability is that of its head after the end of the word
before, times that of its rest, which depends on the word alone.  Each distinct
head with such an end and each distinct rest is spelt once in a block of
documents, however often it occurs:

1. ``code_blocks`` turns documents into blocks of word numbers, each with its
   own vocabulary.
2. The byte contexts of all heads and rests are counted over the whole corpus, and
   ``build_model`` weights the tree.
3. ``score_documents`` brings the counts and scores back to the blocks and sums
   them up by document.

Between blocks and model, words travel in arrays by a share of the vocabulary,
and byte contexts in arrays by their last bytes.  A row for each would take
several times the memory and disk.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.storage import read_table, stored

DEPTH = 5

# Each further byte of the word before predicts better, and makes more distinct
# heads to score.
REACH = 2

# First bytes of a word, or of a shorter one and the space after it, with the word before in their context.
HEAD = DEPTH - 1

# Bytes of text to a block; they bound what a task holds.
BLOCK_BYTES = 8_000_000

# Shares of the vocabulary. The words of a share, with those of all blocks, are counted at once.
SHARES = 1024

# Heads or rests of words spelt out at once.
PARTS_AT_ONCE = 200_000

# Contexts from which on a subtree is weighted one bit at a time.
MANY_CONTEXTS = 20_000

# The tree is cut into subtrees by the last bytes of the context.
TOP = 2

# Every text ends with a token of its own. Words can't hold a line break.
END = b"\n"

_SMOOTH = 0.1


def code_blocks(docs: DataFrame) -> DataFrame:
    """Documents as blocks of word numbers, with each block's vocabulary and its counts in training documents.

    Documents whose id has a checksum divisible by ten are held out from
    training.  Those without an id are not.
    """

    def block(number: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, texts = (pa.concat_arrays([x.column(i) for x in rows]) for i in (0, 1))
        held_out = np.array([x is not None and zlib.crc32(str(x).encode()) % 10 == 0 for x in keys.to_pylist()])
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        flat, of_text = split.flatten(), pc.list_parent_indices(split)
        some = pc.greater(pc.binary_length(flat), 0)  # white space at either end of a text leaves an empty word
        coded = flat.filter(some).dictionary_encode()
        sizes = np.bincount(of_text.filter(some).to_numpy(), minlength=len(keys))
        codes = np.insert(coded.indices.to_numpy(), np.cumsum(sizes), len(coded.dictionary))
        sizes += 1
        words = pa.concat_arrays([coded.dictionary.cast(pa.binary()), pa.array([END])])
        trained = np.bincount(codes[np.repeat(~held_out, sizes)], minlength=len(words))
        lists = [keys, pa.array(held_out), pa.array(sizes, pa.int32()), pa.array(codes, pa.int32()), words, pa.array(trained, pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)], names)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows, size = [], 0
        for batch in batches:
            start = 0
            for end, length in enumerate(pc.binary_length(batch.column(1)).to_pylist(), 1):
                size += length or 0
                if size >= BLOCK_BYTES:
                    yield block(number, [*rows, batch.slice(start, end - start)])
                    number += 1
                    rows, size, start = [], 0, end
            if start < batch.num_rows:
                rows.append(batch.slice(start))
        if rows:
            yield block(number, rows)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_id array<{doc_id}>, held_out array<boolean>, sizes array<int>, codes array<int>, words array<binary>, trained array<long>"
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(code, schema)


def word_parts(words: list[bytes], codes: np.ndarray) -> list[tuple[list[bytes], list[bytes], np.ndarray]]:
    """What the words of a text are spelt from: their distinct heads, then their rests.

    Each of the two has the bytes before every part, the parts, and the number
    of each word's part.  The first word of a document follows an end token,
    which the last document of a block also has.
    """
    ends: dict[bytes, int] = {}
    heads: dict[bytes, int] = {}
    end_of = np.fromiter((ends.setdefault(x[-REACH:], len(ends)) for x in words), np.int64, len(words))
    head_of = np.fromiter((heads.setdefault((x + b" ")[:HEAD], len(heads)) for x in words), np.int64, len(words))
    pairs = end_of[np.roll(codes, 1)]
    pairs *= len(heads)
    pairs += head_of[codes]
    distinct = pa.array(pairs).dictionary_encode()
    end, head = (x.tolist() for x in np.divmod(distinct.dictionary.to_numpy(), len(heads)))
    before, begun = [x + b" " for x in ends], [*heads]
    return [
        ([before[i] for i in end], [begun[i] for i in head], distinct.indices.to_numpy()),
        ([b" " + x[:HEAD] for x in words], [(x + b" ")[HEAD:] for x in words], codes),
    ]


def byte_contexts(before: list[bytes], parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each part after its ``DEPTH`` preceding ones, packed into an integer; and the byte's part.

    ``before`` has the bytes before each part, ``DEPTH`` at most.  What would
    lie further back is 0.
    """
    line = np.frombuffer(b"".join([x.rjust(DEPTH, b"\0") + y for x, y in zip(before, parts)]), np.uint8).astype(np.int64)
    of_part = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
    width = len(line) - DEPTH
    grams = line[:width].copy()
    for k in range(1, DEPTH + 1):
        grams <<= 8
        grams |= line[k : k + width]
    return grams[np.arange(len(of_part)) + of_part * DEPTH], of_part


def _spelt(before: list[bytes], parts: list[bytes]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The byte contexts of all parts, a slice of the parts at a time."""
    for at in range(0, len(parts), PARTS_AT_ONCE):
        some = slice(at, min(at + PARTS_AT_ONCE, len(parts)))
        yield some, *byte_contexts(before[some], parts[some])


def _summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(place, n, len(distinct))


def _cut(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Values as one list from each start to the next."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _by_suffix(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings the grams with the same last bytes of context together, and those bytes in that order."""
    suffix = _suffix(grams)
    order = np.argsort(suffix, kind="stable")
    return order, suffix[order]


def _gram_counts(blocks: DataFrame) -> DataFrame:
    """The distinct byte contexts of each block by their last bytes, counted in training text: ``block``, ``suffix``, ``grams``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, number in enumerate(batch.column(0).to_pylist()):
                held_out, sizes, codes = (batch.column(i)[k].values.to_numpy(zero_copy_only=False) for i in (1, 2, 3))
                words = batch.column(4)[k].values.to_pylist()
                trained, found = np.repeat(~held_out, sizes), []
                for before, parts, place in word_parts(words, codes):
                    n = np.bincount(place, trained, len(parts))
                    found += [_summed(grams, n[some][of_part]) for some, grams, of_part in _spelt(before, parts)]
                grams, n = _summed(*map(np.concatenate, zip(*found)))
                order, suffix = _by_suffix(grams)
                starts = _runs(suffix)
                columns = [pa.array(np.full(len(starts), number)), pa.array(suffix[starts]), _cut(grams[order], starts), _cut(n[order].astype(np.int64), starts)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "suffix", "grams", "n"])

    return blocks.select("block", "held_out", "sizes", "codes", "words").mapInArrow(count, "block long, suffix long, grams array<long>, n array<long>")


def _by_share(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings the words of each share of the vocabulary together, and the shares in that order."""
    share = (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % SHARES).astype(np.int64)
    order = np.argsort(share, kind="stable")
    return order, share[order]


def _word_counts(blocks: DataFrame) -> DataFrame:
    """How often training text has each word of each block: ``block``, ``share``, ``n``.

    ``n`` is in the order of ``_by_share``.  One row of each share also has the
    share's ``tokens`` in training text and its distinct words there, ``types``.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, number in enumerate(batch.column(0).to_pylist()):
                words, trained = (batch.column(i)[k].values for i in (1, 2))
                order, share = _by_share(words)
                starts = _runs(share)
                ends = pa.array(np.append(starts, len(share)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, x.take(pa.array(order))) for x in (words, trained)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), number)), pa.array(share[starts]), *lists], ["block", "share", "words", "trained"])

    def add(rows: pa.Table) -> pa.Table:
        words = rows["words"].combine_chunks()
        coded = words.flatten().dictionary_encode()
        place = coded.indices.to_numpy()
        n = np.bincount(place, rows["trained"].combine_chunks().flatten().to_numpy(), len(coded.dictionary)).astype(np.int64)
        sizes = words.value_lengths().to_numpy()
        sums = np.zeros((2, len(rows)), np.int64)
        sums[:, 0] = n.sum(), np.count_nonzero(n)
        return pa.table({"block": rows["block"], "share": rows["share"], "n": _cut(n[place], np.cumsum(sizes) - sizes), "tokens": sums[0], "types": sums[1]})

    dealt = blocks.select("block", "words", "trained").mapInArrow(deal, "block long, share long, words array<binary>, trained array<long>")
    return dealt.groupBy("share").applyInArrow(add, "block long, share long, n array<long>, tokens long, types long")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 1/2, by Stirling's series from x + 6 on."""
    low = np.ones_like(x)
    for k in range(6):
        low = low * (x + k)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(low)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives to any order of these bits."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


def weigh(keys: list[np.ndarray], zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weight a context tree and predict the next bit with it.

    Each element is a number of bits seen in one place; ``keys`` names its node
    at every depth, shallowest first.  ``below`` has the log-probabilities of
    the trees that continue under the deepest nodes, if any do.  Returns for
    each element the probability of a 0 and of a 1 by this tree's own
    estimates, the weight left for the tree below, and the log-probability of
    all bits at its shallowest node.
    """
    nodes = []
    for key in keys:
        _, first, place = np.unique(key, return_index=True, return_inverse=True)
        nodes.append((first, place, np.bincount(place, zeros), np.bincount(place, ones)))
    # From the deepest nodes up: the block probability of each node's subtree.
    shares, weighted = [], None
    for depth in range(len(keys) - 1, -1, -1):
        first, place, a, b = nodes[depth]
        own = _log_kt(a, b)
        if depth == len(keys) - 1:
            children = None if below is None else np.bincount(place, below)
        else:
            children = np.bincount(place[nodes[depth + 1][0]], weighted, len(first))
        if children is None:
            weighted, share = own, np.ones(len(own))
        else:
            weighted = np.logaddexp(own, children) - np.log(2)
            share = 1 / (1 + np.exp(np.clip(children - own, -700, 700)))
        shares.insert(0, share)
    # From the shallowest down: each depth takes its share of the weight left.
    zero, one, left = np.zeros(len(zeros)), np.zeros(len(zeros)), np.ones(len(zeros))
    for depth, (_, place, a, b) in enumerate(nodes):
        seen = (nodes[depth + 1][2] + nodes[depth + 1][3])[nodes[depth + 1][1]] if depth + 1 < len(nodes) else zeros + ones if below is not None else 0
        # Contexts that training never met have nothing to add.
        taken = left * np.where(np.asarray(seen) > 0, shares[depth][place], 1.0)
        chance = ((b + 0.5) / (a + b + 1))[place]
        zero, one, left = zero + taken * (1 - chance), one + taken * chance, left - taken
    return zero, one, left, weighted[nodes[0][1]]


def _suffix(grams: np.ndarray) -> np.ndarray:
    """The last ``TOP`` bytes of each gram's context."""
    return (grams >> 8) & ((1 << 8 * TOP) - 1)


def _bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the byte that ends each gram, its eight bits and the node of the byte's binary tree at which each is decided."""
    byte, steps = (grams & 255).astype(np.int16)[:, None], np.arange(8, dtype=np.int16)
    return (byte >> (7 - steps)) & 1, (1 << steps) | (byte >> (8 - steps))


def _subtree(_: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Weight the tree below one context of ``TOP`` bytes; one row with predictions and with the sums for the top."""
    frame = frame.sort_values("gram")
    grams, n = frame["gram"].to_numpy(), frame["n"].to_numpy(float)
    bits, steps = _bits(grams)
    chances, tops = np.empty(bits.shape), []
    # Each node of a byte's binary tree has a context tree of its own, so some bits can go before others, which takes less memory.
    width = 1 if len(grams) >= MANY_CONTEXTS else 8
    contexts = [((grams >> 8) & ((1 << 8 * d) - 1))[:, None] << 8 for d in range(TOP, DEPTH + 1)]
    for at in range(0, 8, width):
        bit, step = (x[:, at : at + width].ravel() for x in (bits, steps))
        each = np.repeat(n, width)
        ones = each * bit
        zero, one, _, block = weigh([(x | steps[:, at : at + width]).ravel() for x in contexts], each - ones, ones)
        chances[:, at : at + width] = np.where(bit == 1, one, zero).reshape(-1, width)
        found, first, place = np.unique(step, return_index=True, return_inverse=True)
        tops.append((found.astype(np.int64), np.bincount(place, each - ones), np.bincount(place, ones), block[first]))
    row = {"suffix": int(_suffix(grams[0])), "grams": grams, "chances": chances.ravel()}
    row |= dict(zip(("steps", "zeros", "ones", "block"), map(np.concatenate, zip(*tops))))
    return pd.DataFrame({k: [v] for k, v in row.items()})


def build_model(counts: DataFrame) -> DataFrame:
    """Log10-probability of each byte in its context: ``gram``, ``score``, from counts of ``gram``."""
    return _scored_subtrees(counts).select(F.inline(F.arrays_zip("grams", "scores")).alias("gram", "score"))


def _scored_subtrees(counts: DataFrame) -> DataFrame:
    """The model by the last bytes of the context: ``suffix``, ``grams`` in ascending order, ``scores``.

    The subtree below each context of two bytes is weighted in one task; it
    holds distinct contexts only, never text.  The two levels above, at most
    65,536 contexts whatever the size of the corpus, are weighted at once.
    """
    spark = counts.sparkSession
    suffix = F.shiftright("gram", 8).bitwiseAND((1 << 8 * TOP) - 1)
    schema = "suffix long, grams array<long>, chances array<double>, steps array<long>, zeros array<double>, ones array<double>, block array<double>"
    subtrees = stored(counts.select("gram", "n", suffix.alias("suffix")).groupBy("suffix").applyInPandas(_subtree, schema), "subtrees")
    tops: dict[int, np.ndarray] = {}
    if rows := subtrees.select("suffix", "steps", "zeros", "ones", "block").collect():
        suffixes = np.repeat([r.suffix for r in rows], [len(r.steps) for r in rows])
        steps, zeros, ones, block = (np.concatenate([r[k] for r in rows]) for k in ("steps", "zeros", "ones", "block"))
        keys = [((suffixes & ((1 << 8 * d) - 1)) << 8) | steps for d in range(TOP)]
        zero, one, left, _ = weigh([*keys], zeros, ones, block)
        for r in rows:
            tops[r.suffix] = np.zeros((256, 3))
        for s, k, *values in zip(suffixes.tolist(), steps.tolist(), zero, one, left):
            tops[s][k] = values
    shared = spark.sparkContext.broadcast(tops)

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                bits, steps = _bits(row.grams)
                top = shared.value[row.suffix][steps]
                chance = np.where(bits == 1, top[..., 1], top[..., 0]) + top[..., 2] * row.chances.reshape(-1, 8)
                yield pd.DataFrame({"suffix": [row.suffix], "grams": [row.grams], "scores": [np.log10(chance).sum(axis=1)]})

    return subtrees.select("suffix", "grams", "chances").mapInPandas(finish, "suffix long, grams array<long>, scores array<double>")


def _gram_scores(grams: DataFrame, model: DataFrame) -> DataFrame:
    """The model's score of each byte context of each block: ``block``, ``suffix``, ``scores``.

    ``scores`` are in the order of the row's ``grams``, which stay behind.  The blocks' contexts with the same last bytes stream past that part of the model.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = scores = np.empty(0)
        for batch in batches:
            asking, found = [], []
            for k, number in enumerate(batch.column(0).to_pylist()):
                grams = batch.column(2)[k].values.to_numpy()
                if number is None:
                    # Seven digits of a byte's score are enough, and take half the room.
                    known, scores = grams.copy(), batch.column(3)[k].values.to_numpy().astype(np.float32)
                else:
                    asking.append(k)
                    found.append(scores[np.searchsorted(known, grams)])
            if asking:
                starts = np.cumsum([0, *map(len, found[:-1])])
                rows = batch.select(["block", "suffix"]).take(pa.array(asking))
                yield pa.RecordBatch.from_arrays([*rows.columns, _cut(np.concatenate(found), starts)], ["block", "suffix", "scores"])

    # Rows of the model have no block, so they come first.
    rows = grams.drop("n").unionByName(model, allowMissingColumns=True).repartition("suffix").sortWithinPartitions("suffix", "block")
    return rows.select("block", "suffix", "grams", "scores").mapInArrow(look_up, "block long, suffix long, scores array<float>")


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text by a model of all texts that aren't held out.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and the end), ``n_known`` (those met in training),
    ``train_tokens``, ``base_score`` (log10-probability by smoothed word
    frequencies), ``score`` (log10-probability by the context tree) and
    ``bits_per_byte`` (its code length).  Null and empty texts have the end
    token alone.
    """
    # A row group to a block, else writing and reading would hold many blocks at once.
    blocks = stored(code_blocks(docs), "word-blocks", {"parquet.block.row.count.limit": "1"})
    counts = stored(_word_counts(blocks), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    grams = stored(_gram_counts(blocks), "byte-contexts")
    each = grams.select(F.inline(F.arrays_zip("grams", "n")).alias("gram", "n"))
    scores = _gram_scores(grams, _scored_subtrees(each.groupBy("gram").agg(F.sum("n").alias("n"))))

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        doc_id, held_out, sizes, codes, words = (texts[k].combine_chunks().flatten() for k in ("doc_id", "held_out", "sizes", "codes", "words"))
        sizes, codes = sizes.to_numpy().astype(np.int64), codes.to_numpy()
        known = np.empty(len(words), np.int64)
        known[_by_share(words)[0]] = found.sort_by("share")["n"].combine_chunks().flatten().to_numpy()
        base = np.log10((known + _SMOOTH) / (total + _SMOOTH * (distinct + 1)))
        spelt = [(place, len(parts), [*_spelt(before, parts)]) for before, parts, place in word_parts(words.to_pylist(), codes)]
        distinct_grams = np.unique(np.concatenate([grams for *_, slices in spelt for _, grams, _ in slices]))
        of_gram = np.empty(len(distinct_grams))
        of_gram[_by_suffix(distinct_grams)[0]] = found.sort_by("suffix")["scores"].combine_chunks().flatten().to_numpy()
        tree = np.zeros(len(codes))
        for place, n_parts, slices in spelt:
            of_parts = np.zeros(n_parts)
            for some, grams, of_part in slices:
                of_parts[some] = np.bincount(of_part, of_gram[np.searchsorted(distinct_grams, grams)], some.stop - some.start)
            tree += of_parts[place]
        lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        starts = np.cumsum(sizes) - sizes
        by_doc = lambda values: np.add.reduceat(values[codes], starts)
        score = np.add.reduceat(tree, starts)
        columns = [doc_id, held_out, sizes, by_doc((known > 0).astype(np.int64)), np.full(len(sizes), total), by_doc(base), score, -score * np.log2(10) / by_doc(lengths)]
        return pa.table(dict(zip(names, columns)))

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    names = [x.split()[0] for x in schema.split(", ")]
    found = counts.select("block", "share", "n").unionByName(scores, allowMissingColumns=True)
    return blocks.drop("trained").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(add_up, schema)


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context-tree scores of all documents."""
    return score_documents(read_table(spark, data_dir, "documents"))
