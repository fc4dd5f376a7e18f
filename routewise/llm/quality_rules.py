"""Quality rules that are learnt from labelled documents and can be read.

A *decision list* is a sequence of rules, each a conjunction of a few
thresholds on text statistics ("more than 1.2 symbols a word and fewer than
...").  Learning covers the poor documents rule by rule: a rule grows condition
by condition while that raises its information gain, is pruned on examples that
it hasn't seen, and takes the documents that it covers out of the search for the
next.  The statistics and the finished list are built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.storage import read_table

# White space that separates words.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Base rules: fewest words, and the largest share of words in repeated windows.
MIN_WORDS = 50
MAX_REPEATED = 0.5

# Most labelled documents that the list is learnt from.
TRAINING_DOCS = 10_000

FEATURES = ("word_length", "symbols", "capitals", "marks", "line_words", "dup_lines", "repeats", "n_words")

# A rule is kept if at least so many of the unseen documents that it covers are poor.
MIN_PRECISION = 0.85
MAX_CONDITIONS = 4
MAX_RULES = 12


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _count(text: Column, characters: str) -> Column:
    """How often any of some ASCII characters occurs; plain replacements are many times faster than patterns."""
    return (F.octet_length(text) - F.octet_length(_without(text, characters))).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text.

    Windows are sorted by a 64-bit hash with their position in the low bits, so
    equal ones become neighbours; this takes n log n steps for n words.
    """

    def covered(packed: Column, bits: Column) -> Column:
        key = lambda x: F.call_function("shiftrightunsigned", x, bits)
        again = F.filter(packed, lambda x, i: (key(x) == key(F.get(packed, i - 1))) | (key(x) == key(F.get(packed, i + 1))))
        start = F.transform(again, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(start, lambda i: F.array(i, i + 1, i + 2)))))

    def windows(words: Column) -> Column:
        bits = F.length(F.bin(F.size(words)))
        hashed = F.transform(F.slice(words, 1, F.size(words) - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        number = lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))
        search = lambda h: let(F.sort_array(F.transform(h, number)), lambda packed: covered(packed, bits))
        return let(hashed, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(search(h)))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(words, windows)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts that the rules use, one row for each document; a null text has no words and no lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = text
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(_without(F.col("text"), BLANKS)).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        _count(F.col("text"), "!?").alias("n_marks"),
    )


def feature_columns() -> dict[str, Column]:
    """The features that conditions compare with thresholds, from the columns of ``text_statistics``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    values = (
        F.col("word_chars") / words,
        F.col("n_symbols") / words,
        F.col("n_capitals") / chars,
        F.col("n_marks") / words,
        F.col("n_words") / lines,
        F.col("n_dup_lines") / lines,
        F.col("n_repeat_words") / words,
        F.col("n_words").cast("double"),
    )
    return dict(zip(FEATURES, values))


@dataclass(frozen=True)
class Condition:
    """A feature above (``more``) or at most at a threshold."""

    feature: str
    more: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return (x[:, FEATURES.index(self.feature)] > self.threshold) == self.more

    def column(self) -> Column:
        value = feature_columns()[self.feature]
        return value > self.threshold if self.more else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for condition in rule:
        out &= condition.holds(x)
    return out


def _thresholds(values: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """Values at even steps through both classes, each with the next smaller value."""
    steps, ordered = np.linspace(0, 1, 31), np.unique(values)
    at = np.concatenate([np.quantile(values[c], steps, method="nearest") for c in (poor, ~poor)])
    before = ordered[np.maximum(np.searchsorted(ordered, at) - 1, 0)]
    return np.unique(np.concatenate([at, before]))


def _centred(condition: Condition, x: np.ndarray) -> Condition:
    """Move a threshold to the middle of the gap between the values that it parts."""
    values = x[:, FEATURES.index(condition.feature)]
    below, above = values[values <= condition.threshold], values[values > condition.threshold]
    if not len(below) or not len(above):
        return condition
    return replace(condition, threshold=float((below.max() + above.min()) / 2))


def _grow(x: np.ndarray, poor: np.ndarray) -> Rule:
    """Add the condition of the highest information gain until no good document is covered."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~poor).any() and (inside & poor).any():
        p, n = (inside & poor).sum(), inside.sum()
        best, gain = None, 1e-9
        for k, feature in enumerate(FEATURES):
            for threshold in _thresholds(x[inside, k], poor[inside]):
                for more in (True, False):
                    now = inside & ((x[:, k] > threshold) == more)
                    if caught := (now & poor).sum():
                        value = caught * (np.log2(caught / now.sum()) - np.log2(p / n))
                        if value > gain:
                            best, gain = Condition(feature, more, float(threshold)), value
        if best is None:
            break
        best = _centred(best, x[inside])
        rule = (*rule, best)
        inside &= best.holds(x)
    return rule


def _prune(rule: Rule, x: np.ndarray, poor: np.ndarray) -> tuple[Rule, float]:
    """Drop final conditions while that doesn't worsen the rule on unseen documents; also returns its precision there."""

    def worth(part: Rule) -> tuple[float, int]:
        inside = _covers(part, x)
        good, bad = (inside & ~poor).sum(), (inside & poor).sum()
        return (bad - good) / max(1, bad + good), -len(part)

    best = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
    inside = _covers(best, x)
    return best, (inside & poor).sum() / max(1, inside.sum())


def learn_rules(x: np.ndarray, poor: np.ndarray) -> list[Rule]:
    """Learn a decision list that rejects poor documents; empty if no reliable rule exists.

    ``x`` has a row for each document and a column for each of ``FEATURES``.
    Every third document is kept for pruning.
    """
    rules: list[Rule] = []
    unseen = np.arange(len(x)) % 3 == 2
    while len(rules) < MAX_RULES and (poor & ~unseen).sum() >= 5:
        rule = _grow(x[~unseen], poor[~unseen])
        if not rule:
            break
        rule, precision = _prune(rule, x[unseen], poor[unseen])
        if precision < MIN_PRECISION:
            break
        rules.append(rule)
        rest = ~_covers(rule, x)
        x, poor, unseen = x[rest], poor[rest], unseen[rest]
    return rules


def decision(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that rejects a document; null for documents that all rules let pass."""
    first = F.lit(None).cast("int")
    for number, rule in reversed([*enumerate(rules, 1)]):
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        first = F.when(holds, number).otherwise(first)
    return first


def train(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn the list from at most ``TRAINING_DOCS`` labelled documents, taken in the order of a hash of their ids."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_DOCS)
    examples = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi"))
    rows = examples.join(F.broadcast(chosen), "doc_id").where(F.col("n_words") >= MIN_WORDS)
    found = rows.select("doc_id", "quality", *[c.alias(k) for k, c in feature_columns().items() if k != "n_words"], F.col("n_words").cast("double")).collect()
    found.sort(key=lambda row: (row.doc_id * 2654435761 % 2**32 if isinstance(row.doc_id, int) else str(row.doc_id), row.quality))
    x = np.array([row[2:] for row in found], float).reshape(len(found), len(FEATURES))
    return learn_rules(x, np.array([row.quality == 0 for row in found], bool))


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every document.

    Returns ``doc_id``, the statistics, ``base_failed`` (under ``MIN_WORDS``
    words, or over ``MAX_REPEATED`` of them in repeated windows), ``rule``
    (number of the learnt rule that rejects it) and ``kept``.  Null, empty and
    wordless texts fail the base rules.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = text_statistics(docs).withColumn("base_failed", failed).withColumn("rule", decision(rules))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents by rules learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return apply_rules(docs, train(docs, read_table(spark, data_dir, "labels")))
