"""A positional index of the training text, and searches for benchmark passages in it.

The index is a table with one row for each *shard*, a run of documents of
bounded size.  A row holds the shard's terms and, for each term, the ascending
positions at which it occurs.  Documents of a shard lie on one line of
positions, with gaps between them that no phrase can bridge.

A search looks a phrase up in each shard on its own: it takes the positions of
the phrase's rarest term, shifts them to where the phrase would begin, and
intersects them with the shifted positions of the other terms, rarest first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.storage import read_table, stored

# Words are runs of ASCII letters and digits and of any other characters
# outside ASCII; A-Z become small.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# Words to a shard, positions left free between documents, and the size of the
# blocks in which a benchmark is sent to the tasks.
SHARD_WORDS = 500_000
GAP = 1_000
BLOCK_CHARS = 8_000_000

INDEX_SCHEMA = "row_id array<long>, doc_id array<{doc_id}>, doc_start array<int>, n_words array<int>, terms array<binary>, term_start array<int>, positions array<int>"
_MATCHES = "array<struct<item_id:string,start:long,length:long>>"


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text, in UTF-8."""
    return (text or "").encode().translate(_TO_WORDS).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of every document; see ``INDEX_SCHEMA`` for the columns.

    Null and empty texts are indexed as documents without words.  Repeated
    rows are documents of their own: ``row_id`` tells them apart.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id, found, keys, size = TaskContext.get().partitionId() << 40, [], [], 0

        def shard() -> pa.RecordBatch:
            codes: defaultdict = defaultdict()
            codes.default_factory = codes.__len__
            sizes = np.array([len(x) for x in found], np.int64)
            starts = np.concatenate([[0], np.cumsum(sizes + GAP)])[:-1]
            terms = np.fromiter((c for words in found for c in map(codes.__getitem__, words)), np.int32, int(sizes.sum()))
            places = (np.arange(len(terms)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)).astype(np.int32)
            order = np.argsort(terms, kind="stable")
            ends = np.cumsum(np.bincount(terms, minlength=len(codes)))
            columns = [np.arange(row_id, row_id + len(found)), keys, starts.astype(np.int32), sizes.astype(np.int32), list(codes), np.concatenate([[0], ends]).astype(np.int32), places[order]]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(columns, types)], names)

        for whole in batches:
            types = [pa.list_(t) for t in (pa.int64(), whole.schema.field(0).type, pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int32())]
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    found.append(words_of(text))
                    keys.append(key)
                    size += len(found[-1]) + GAP
                    if size >= SHARD_WORDS:
                        yield shard()
                        row_id, found, keys, size = row_id + len(found), [], [], 0
        if found:
            yield shard()

    schema = INDEX_SCHEMA.format(doc_id=docs.schema["doc_id"].dataType.simpleString())
    names = [x.split()[0] for x in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(index, schema)


def phrases(items: list[tuple], window: int) -> tuple[list[bytes], list[tuple[str, list[int]]]]:
    """Terms of some items, and each item's phrases of ``window`` words as numbers of terms.

    An item with fewer words is one phrase; one without words has none.
    """
    codes: defaultdict = defaultdict()
    codes.default_factory = codes.__len__
    found = []
    for item_id, text in items:
        words = [codes[x] for x in words_of(text)]
        found += [(str(item_id), words[i : i + window]) for i in range(max(1, len(words) - window + 1)) if words]
    return list(codes), found


def occurrences(postings: list[np.ndarray], slop: int = 0) -> np.ndarray:
    """Positions at which a phrase begins, given the positions of each of its terms.

    With ``slop``, a term may stand up to so many words from its exact place.
    """
    first, *rest = sorted(range(len(postings)), key=lambda k: len(postings[k]))
    begins = postings[first].astype(np.int64) - first
    for k in rest:
        if not len(begins):
            break
        at = np.searchsorted(postings[k], begins + k - slop)
        near = postings[k][np.minimum(at, len(postings[k]) - 1)]
        begins = begins[(at < len(postings[k])) & (near <= begins + k + slop)]
    return begins


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Find all phrases of ``window`` words that documents share with ``items`` (``item_id``, ``text``).

    Returns one row for each indexed document: ``doc_id``, ``n_words`` and
    ``matches``, the stretches of words covered by each item's phrases
    (``item_id``, ``start``, ``length``), merged where they overlap.  ``slop``
    turns exact phrases into proximity matches.  Items are sent to the tasks in
    blocks of bounded size.  Items without words or without an id match
    nothing; an empty ``items`` leaves all documents without matches.
    """
    if window + slop >= GAP:
        raise ValueError(f"a phrase and its slop must stay under {GAP} words")
    context = index.sparkSession.sparkContext

    def search(block) -> DataFrame:
        shared = context.broadcast(phrases(block, window))

        def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            terms, wanted = shared.value
            for frame in frames:
                for shard in frame.itertuples(index=False):
                    local = dict(zip(shard.terms, range(len(shard.terms))))
                    postings = [shard.positions[shard.term_start[k] : shard.term_start[k + 1]] if (k := local.get(t)) is not None else None for t in terms]
                    spans = defaultdict(list)
                    for item_id, phrase in wanted:
                        lists = [postings[t] for t in phrase]
                        if all(x is not None for x in lists) and len(begins := occurrences(lists, slop)):
                            docs = np.searchsorted(shard.doc_start, np.maximum(begins, 0), side="right") - 1
                            for doc, begin in zip(docs.tolist(), begins.tolist()):
                                start = max(0, begin - int(shard.doc_start[doc]))
                                stretches = spans[doc, item_id]
                                stretches.append([start, min(start + len(phrase), int(shard.n_words[doc]))])
                    matches: list[list] = [[] for _ in shard.doc_id]
                    for (doc, item_id), stretches in spans.items():
                        merged: list[list[int]] = []
                        for start, stop in sorted(stretches):
                            if merged and start <= merged[-1][1]:
                                merged[-1][1] = max(merged[-1][1], stop)
                            else:
                                merged.append([start, stop])
                        matches[doc] += [{"item_id": item_id, "start": a, "length": b - a} for a, b in merged]
                    yield pd.DataFrame({"row_id": shard.row_id, "doc_id": shard.doc_id, "n_words": shard.n_words, "matches": matches})

        doc_id = index.schema["doc_id"].dataType.elementType.simpleString()
        return index.mapInPandas(look_up, f"row_id long, doc_id {doc_id}, n_words long, matches {_MATCHES}")

    parts, block, size = [], [], 0
    for item in items.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        block.append((item.item_id, item.text))
        size += len(item.text)
        if size >= BLOCK_CHARS:
            parts.append(search(block))
            block, size = [], 0
    if block or not parts:
        parts.append(search(block))
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.union(part)
        found = found.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found.drop("row_id")


def covered(matches: Column) -> Column:
    """Words that lie in at least one of the stretches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.start.alias("start"), (m.start + m.length).alias("stop"))))
    zero = F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("total"))

    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(span.stop - F.greatest(done.stop, span.start), F.lit(0).cast("long"))
        return F.struct(F.greatest(done.stop, span.stop).alias("stop"), (done.total + fresh).alias("total"))

    return F.aggregate(spans, zero, add, lambda done: done.total)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Tell for each document how much of a benchmark it repeats.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared phrase),
    ``n_items`` and ``items_sha256`` (number and checksum of the items found)
    and ``contaminated``.
    """
    found = find_phrases(stored(build_index(docs), "phrase-index"), benchmark, window)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    return found.select(
        "doc_id",
        "n_words",
        covered(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in all documents."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
