"""Spelling variants against a comparison of all pairs of words, on texts made up here."""

from __future__ import annotations

import collections
import random
import re

from routewise.llm import spelling_variants
from routewise.llm.spelling_variants import Filters, Words, edits

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def by_hand(texts: list[str | None]) -> dict[str, tuple]:
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for t in texts for x in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in collections.Counter(runs).items() if len(w) >= 6 and c >= 5}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        top = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = top if top and n[top] >= 5 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcéÀß", k=rng.randint(5, 8))) for _ in range(40)]
    counted = {w: rng.choice([4, 5, 30, 200]) for w in words}
    for w in words:
        for _ in range(5):
            at = rng.randrange(len(w))
            counted[w[:at] + rng.choice(["", "a", "z" + w[at], "ÿ"]) + w[at + 1 :]] = rng.choice([5, 6, 26, 130])
    # A chain of forms, a long word with a variant, and letters that repeat.
    counted |= {"planets": 1000, "planet": 190, "plonet": 30, "plonat": 5, "q" * 900: 5, "q" * 899: 40, "aaaaaaa": 6, "aaaaaa": 31}
    bag = [w.upper() if w.isascii() and k % 3 == 0 else w for w, c in counted.items() for k in range(c)]
    rng.shuffle(bag)
    return [None, "", "12 34", *(rng.choice([" ", "-", "\n"]).join(bag[k : k + 90]) for k in range(0, len(bag), 90))]


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    expected = by_hand(texts)
    assert expected["plonat"][:2] == ("plonet", "planets") and sum(x[0] is not None for x in expected.values()) > 20
    docs = spark.createDataFrame([(k % 50, t, "x", None) for k, t in enumerate(texts)], SCHEMA)
    # One filter, and a vocabulary probed in several parts.
    for words in (spelling_variants.FILTER_WORDS, 70):
        monkeypatch.setattr(spelling_variants, "FILTER_WORDS", words)
        got = spelling_variants.spelling_variants(docs).collect()
        assert {r.word: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_no_words_give_no_rows(spark):
    for rows in ([], [(1, None, None, None), (None, "", None, None)]):
        assert spelling_variants.spelling_variants(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_filters_hold_every_word_and_few_others():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abcdefgh", k=8)) for _ in range(5000)})
    filters = Filters({8: len(words)})
    laid = Words(words)
    blocks, bits = filters.place(laid.hashes, laid.lengths)
    for block, bit in zip(blocks.tolist(), bits):
        filters.bits[block] |= bit
    assert filters.may_hold(laid.hashes, laid.lengths).all()
    known = set(words)
    found = {(words[k], x) for k, x in edits(words[:1000], filters)}
    real = {(w, x) for w in words[:1000] for x in known if w < x and one_edit(w, x)}
    assert real <= found and len(found - real) < 1000
