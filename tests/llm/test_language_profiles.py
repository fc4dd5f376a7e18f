"""Language profiles against a plain count of n-grams and on held-out sentences made up here."""

from __future__ import annotations

import collections
import random

import pytest

from routewise.llm import language_profiles

SCHEMA = "doc_id long, text string, lang string, score string"
WORDS = {
    "en": "the of and with have this that from river house garden morning street winter through because".split(),
    "de": "der die und mit haben nicht dieser Fluss Häuser Garten Morgen Straße Winter durch weil schön".split(),
    "fr": "le la et avec avoir cette rivière maison jardin matin rue hiver à travers parce que été où".split(),
}


def sentence(lang: str, seed: int, size: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=size)).capitalize() + "."


@pytest.fixture(scope="module")
def taught(spark):
    rows = [(k, sentence(lang, k), lang, "x") for lang in WORDS for k in range(20)]
    return spark.createDataFrame([*rows, (99, "no language", None, None), (98, None, "en", None)], SCHEMA)


def number(gram: str) -> int:
    return sum((1 if x == "_" else ord(x)) << 21 * k for k, x in enumerate(reversed(gram)))


def plain_count(text: str) -> collections.Counter:
    counts = collections.Counter()
    for word in "".join(x if x.isalpha() else " " for x in text.lower()).split():
        marked = f"_{word}_"
        grams = [marked[a:b] for a in range(len(marked)) for b in range(a + 1, min(a + 3, len(marked)) + 1)]
        counts.update(number(x) for x in grams if x != "_")
    return counts


def test_profiles_equal_a_plain_count(taught):
    counts = collections.defaultdict(collections.Counter)
    for row in taught.where("lang is not null and text is not null").collect():
        counts[row.lang] += plain_count(row.text)
    expected = {lang: [g for g, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:400]] for lang, c in counts.items()}
    assert language_profiles.train(taught) == expected


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "  " + " ".join(sentence(lang, k) for k in range(5) for lang in WORDS) + " - 12 "
    for size in (10**6, 100, 37):
        monkeypatch.setattr(language_profiles, "PART_CHARS", size)
        keys, counts = language_profiles.gram_counts(text)
        assert dict(zip(keys.tolist(), counts.tolist())) == plain_count(text)


def test_held_out_sentences_are_recognized(spark, taught):
    profiles = language_profiles.train(taught)
    rows = [(k, sentence(lang, 1000 + k, 12), lang, None) for lang in WORDS for k in range(30)]
    odd = [(200, None, None, None), (201, "", None, None), (202, "12 -- !?", None, None), (None, "the river", None, None), (203, "漢字", None, None)]
    got = language_profiles.identify_languages(spark.createDataFrame(rows + odd, SCHEMA), profiles).collect()
    assert len(got) == len(rows) + len(odd)
    right = [r.lang_pred == row[2] for r, row in zip(got, rows)]
    assert sum(right) >= 0.97 * len(rows)
    assert [(r.lang_pred, r.score) for r in got[-5:-2]] == [("und", 0.0)] * 3
    assert got[-2].lang_pred == "en" and got[-1].score == 0 and all(0 <= r.score <= 1 for r in got)


def test_out_of_place_distance():
    profile = {"x": [number(x) for x in ("a", "b", "_a")], "y": [number(x) for x in ("b", "a_", "zz")]}
    lang, score = language_profiles.Classifier(profile).classify("a")
    # The text's n-grams in order: a, _a, a_, _a_; in x their ranks are 0, 2, none, none.
    assert (lang, score) == ("x", 1 - (0 + 1 + 400 + 400) / (4 * 400))


def test_without_anything_to_learn_from(spark, taught):
    assert language_profiles.train(taught.limit(0)) == {}
    assert {r.lang_pred for r in language_profiles.identify_languages(taught, {}).collect()} == {"und"}
    assert language_profiles.identify_languages(taught.limit(0), {"en": [97]}).count() == 0
