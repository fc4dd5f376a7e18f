"""Which sources hold each measurement, as bits.

An archive has as many sources as database files, some dozens, so the sources
of a measurement fit a few 64-bit integers.  Spark joins such bits in its fast
hash aggregation, before the shuffle as well, where collected sets would make it
sort.  Most measurements share a few sets of sources, so everything about
sources and their overlaps follows from a small table of distinct sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.sources.tables import MEASUREMENT_COLUMNS

WORD_BITS = 64


def number_sources(obs: DataFrame) -> list[str | None]:
    """All source names in order; a name's place is its number."""
    names = [r.source for r in obs.select("source").distinct().collect()]
    return sorted(names, key=lambda x: (x is None, x or ""))


def source_sets(obs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """How many distinct measurements each set of sources holds.

    Returns ``keys`` (measurement columns to tell apart), ``sources`` (the names
    of the set in order) and ``n``.  One shuffle moves each measurement once for
    each task that read it.
    """
    names = number_sources(obs)
    numbered = obs.sparkSession.createDataFrame([(x, k // WORD_BITS, 1 << k % WORD_BITS if k % WORD_BITS < 63 else -(1 << 63)) for k, x in enumerate(names)], "_name string, _word int, _bit long")
    rows = obs.join(F.broadcast(numbered), F.col("source").eqNullSafe(F.col("_name")))
    words = [f"_w{k}" for k in range(-(-len(names) // WORD_BITS) or 1)]
    bits = [F.bit_or(F.when(F.col("_word") == k, F.col("_bit")).otherwise(F.lit(0))).alias(w) for k, w in enumerate(words)]
    sets = rows.groupBy(*MEASUREMENT_COLUMNS).agg(*bits).groupBy(*(keys or []), *words).agg(F.count(F.lit(1)).alias("n"))
    held = F.array_compact(
        F.array(*[F.when(F.getbit(words[k // WORD_BITS], F.lit(k % WORD_BITS)) == 1, F.struct(F.lit(x).cast("string").alias("name"))) for k, x in enumerate(names)])
    )
    named = F.transform(held, lambda x: x["name"]) if names else F.array().cast("array<string>")
    return sets.select(*(keys or []), named.alias("sources"), "n")
