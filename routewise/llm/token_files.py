"""Token ids in ORC files that readers can split and prune.

One row holds one document's ids.  ORC run-length encodes the integers, keeps
the minimum and maximum ``doc_id`` of every stripe and row group, and a Bloom
filter on ``doc_id``.  Rows lie in ascending ``doc_id`` order, so a reader that
asks for some documents skips all other stripes, and one that reads everything
splits the files by stripe.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.storage import new_folder, read_table, stored
from routewise.llm.wordpieces import default_tokenizer, encoder, read_spec

# The id that ends each document.
END_ID = 1

# ORC settings: stripes of 64 MB, an index entry per 1,000 documents, and a
# Bloom filter on the key that documents are looked up by.
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

ROWS_AT_ONCE = 500


def _schema(doc_id_type: str) -> str:
    return f"part int, doc_id {doc_id_type}, part_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write every document's token ids to ``path`` in ascending ``doc_id`` order.

    Columns: ``part`` (number of the file's range of documents), ``doc_id``,
    ``part_start`` (ids before it in its part), ``n_tokens`` and ``ids``, which
    close with ``end_id``.  A null text is an empty one and has the end id
    alone.  Rows that share a ``doc_id`` are all kept, next to each other; a
    null ``doc_id`` comes first.  An existing ``path`` is refused.
    """
    # Texts are encoded where they are read and stored as ids.  Finding the ranges
    # and sorting then handle ids alone, and no text is encoded twice.
    spec = read_spec(tokenizer)
    # Ids of small vocabularies take two bytes on the way.
    width = "<u2" if max(end_id, *json.loads(spec)["model"]["vocab"].values()) < 1 << 16 else "<u4"
    tokens = stored(_encoded(docs, spec, end_id, width), "token-ids")
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_numbered(width), _schema(docs.schema["doc_id"].dataType.simpleString())).write.options(**ORC_OPTIONS).orc(path)


def _encoded(docs: DataFrame, tokenizer_spec: str, end_id: int, width: str) -> DataFrame:
    """Every document's ``doc_id`` and token ``ids``, closed by ``end_id``, as integers of the given width."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(spec.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = [np.frombuffer(words.encode(x) + end, "<u4").astype(width).tobytes() for x in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids binary")


def _numbered(width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task that adds the number of its part, and each document's place there, to documents in order."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = batch.column(1).to_pylist()
                sizes = np.array([len(x) for x in texts], np.int64) // np.dtype(width).itemsize
                ends = np.cumsum(sizes)
                ids = pa.array(np.frombuffer(b"".join(texts), width).astype(np.int32))
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids)
                columns = [pa.array(np.full(len(sizes), part, np.int32)), batch.column(0), pa.array(start + ends - sizes), pa.array(sizes), lists]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "part_start", "n_tokens", "ids"])
                start += int(ends[-1])

    return number


def read_token_files(spark: SparkSession, path: str, doc_id_type: str = "long") -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` reach the files, which then skip the stripes and row
    groups that can't hold the documents asked for.
    """
    files = spark.read.schema(_schema(doc_id_type)).orc(path)
    # One row for each range of documents, so at most as many as there are
    # files: small enough to sum in one task and to send to every executor.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def id_digests(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(keys))
            bounds = np.asarray(lists.offsets) if len(lists) else np.zeros(1, np.int32)
            ids = np.ascontiguousarray(np.asarray(lists.values), "<i4").view(np.uint8)
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], pa.array(sums, pa.int64())], [*keys, "ids_crc32"])

    schema = ", ".join(f"{k} {tokens.schema[k].dataType.simpleString()}" for k in keys)
    return tokens.select(*keys, "ids").mapInArrow(digest, f"{schema}, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each document's place and checksum as read back from them."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    return id_digests(read_token_files(spark, path), ["doc_id", "start", "n_tokens"])
