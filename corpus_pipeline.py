"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with all their columns; the last returns the packed pieces.
``run`` stores the documents after every stage, so a lost executor or a failed
stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm import near_duplicates, packing, phrase_index, quality_rules, toxicity
from routewise.llm.storage import read_table, stored
from routewise.llm.wordpieces import default_tokenizer


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Leave out the documents with the given ids; rows without an id stay.

    The ids are stored first.  Their size is then known, and Spark sends them
    to the documents where they are few instead of moving the documents.
    """
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model, fitted on labelled ones, predicts to be toxic."""
    return toxicity.keep_clean(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the base rules or the learnt rules reject."""
    rules = quality_rules.train(docs, read_table(spark, data_dir, "labels"))
    whole = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    return quality_rules.apply_rules(whole, rules).where("kept").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies, and repeated rows once."""
    classes = stored(near_duplicates.near_duplicates(docs), "classes")
    kept = _without(docs, classes.where("doc_id <> class_id"))
    repeated = stored(classes.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).union(again)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat ten words or more of a benchmark item."""
    return _without(docs, phrase_index.contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2,048 tokens."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
