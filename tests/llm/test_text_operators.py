"""The training-text operators against brute force, exact round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import collections
import gc
import itertools
import random
import re
import weakref
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from routewise.llm import (
    context_tree,
    license_scan,
    main_text,
    near_duplicates,
    packing,
    phrase_index,
    quality_rules,
    token_counts,
    token_files,
    toxicity,
)
from routewise.llm.wordpieces import default_tokenizer

SCHEMA = "doc_id long, text string, score string, ids string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    parts = ["the", "and", "of", "lor", "ipa", "zen", "kra", "tum", "ova", "été", "ßig"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null, empty, blank and long texts, repeated rows, unusual characters; the last two columns clash with results."""
    base = prose(1, 300)
    texts = [
        None, "", " \n\t ", "a", base, base, prose(2, 30_000), "one two three", "x<|endoftext|>y 'S don't 12,5",
        "İstanbul ΣΑΣ été Å", "tab\x1cgroup\x1fend hard em\u0085nel", "á ́b", "!!! ??? $$$",
    ]  # made-up texts
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, "no id here", None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(default_tokenizer())
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(odd, empty, ids):
    got = sorted(((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(odd, default_tokenizer()).collect()), key=str)
    want = sorted(((i, len((t or "").encode()), len(ids(t)), len(ids(t)) > 2048) for i, t, *_ in odd_rows()), key=str)
    assert got == want
    assert token_counts.token_counts(empty, default_tokenizer()).count() == 0


def test_token_files_round_trip(spark, odd, empty, ids, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(odd, path, default_tokenizer())
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in odd_rows()), key=lambda i: (i is not None, i))
    text = {i: t for i, t, *_ in odd_rows()}
    place = 0
    for r in got:
        assert (r.start, r.ids) == (place, [*ids(text[r.doc_id]), 1])
        place += r.n_tokens
    one = token_files.read_token_files(spark, path).where("doc_id = 7")
    assert one.count() == 1
    assert "EqualTo(doc_id,7)" in one._jdf.queryExecution().executedPlan().toString()
    token_files.write_token_files(empty, f"{scratch}/none", default_tokenizer())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_keeps_every_token_once(spark, odd, empty, ids):
    many = spark.createDataFrame([(i, prose(i, 10 + i * 7 % 900), None, None) for i in range(300)], SCHEMA).coalesce(1)
    for docs in (many, odd.where("doc_id <> 4 and doc_id is not null")):
        rows = packing.pack(docs, default_tokenizer()).collect()
        texts, sequences = collections.defaultdict(list), collections.defaultdict(list)
        for r in rows:
            assert len(r.ids) == 4 * r.length
            texts[r.doc_id].append((r.start, r.ids))
            sequences[r.sequence_id].append((r.offset, r.length))
        for row in docs.collect():
            assert b"".join(x for _, x in sorted(texts[row.doc_id])) == np.array([*ids(row.text), 1], "<u4").tobytes()
        sizes = []
        for pieces in sequences.values():
            pieces.sort()
            assert [at for at, _ in pieces] == [0, *itertools.accumulate(n for _, n in pieces[:-1])]
            sizes.append(sum(n for _, n in pieces))
        padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in sizes)
        assert max(sizes) <= 2048 and padding <= 0.01 * sum(sizes)
    assert packing.pack(empty, default_tokenizer()).count() == 0


def test_nonnegative_least_squares_finds_exact_solutions():
    a = np.random.default_rng(0).random((12, 20))
    x = np.where(np.arange(20) % 5 == 0, 3.0, 0.0)
    found = packing.nonnegative_least_squares(a, a @ x)
    assert (found >= 0).all() and np.allclose(a @ found, a @ x)


def test_phrases_equal_a_scan(spark, odd, empty):
    passage = prose(50, 40).split()
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "Short, ONE!"), (3, None), (4, ""), (None, "x"), (1, " ".join(passage))], "item_id long, text string")
    docs = [(1, prose(3, 50) + " " + " ".join(passage[5:25]) + " " + prose(4, 50)), (2, " ".join(passage[:9])), (3, "a short one and short one"), (4, None)]
    got = {r.doc_id: r for r in phrase_index.contamination(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert [(got[i].n_hit, got[i].n_items) for i in (1, 2, 3, 4)] == [(20, 1), (0, 0), (4, 1), (0, 0)]
    near = phrase_index.find_phrases(phrase_index.build_index(spark.createDataFrame([(1, "short and one")], "doc_id long, text string")), items, slop=1)
    assert len(near.first().matches) == 1
    assert phrase_index.contamination(odd, items).count() == len(odd_rows())
    assert phrase_index.contamination(odd, items.limit(0)).where("contaminated").count() == 0
    assert phrase_index.contamination(empty, items).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    texts = []
    for group in range(12):
        words = prose(100 + group, 150).split()
        for copy in range(12):
            changed = list(words)
            for k in random.Random(copy).sample(range(150), copy % 6):
                changed[k] = f"new{copy}x{k}"
            texts.append(" ".join(changed))
    words = prose(99, 150).split()
    texts += [" ".join([*words[: 6 * k], f"other{k}", *words[6 * k + 1 :]]) for k in range(20)]
    got = near_duplicates.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    sets = [{*zip(*(t.split()[k:] for k in range(5)))} for t in texts]
    root = {i: i for i in range(len(texts))}
    links = collections.Counter()
    for i, j in itertools.combinations(root, 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            # Copies of one text count as one, so only the first of them is linked.
            links.update({i: texts[j] not in texts[:j], j: texts[i] not in texts[:i]} if texts[i] != texts[j] else {})
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    assert {r.doc_id: r.class_id for r in got} == root
    assert {r.doc_id: r.n_links for r in got} == {k: links[k] for k in root}
    rows = near_duplicates.near_duplicates(odd).collect()
    assert len(rows) == len(odd_rows())
    assert {r.doc_id: r.class_id for r in rows}[5] == 4
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_copies_are_found_among_many_texts_with_a_shared_passage(spark):
    passage = prose(5, 330)
    texts = [f"{passage} {prose(1000 + k // 2, 35)} {prose(5000 + k, 40)}" for k in range(2400)]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(i, texts[k]) for i, k in enumerate(order)], "doc_id long, text string")
    place = {k: i for i, k in enumerate(order)}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    apart = [k for k in range(0, len(texts), 2) if got[place[k]].class_id != got[place[k + 1]].class_id]
    assert len(apart) <= 0.005 * len(texts) / 2
    assert len({r.class_id for r in got.values()}) >= len(texts) / 2


def test_context_tree_is_a_distribution(spark, odd, empty):
    words = [b"the", b"then", b"than", context_tree.END]
    grams, _ = context_tree.byte_contexts([context_tree.END] * len(words), words)
    start = grams.tolist()[0] & ~255
    seen = collections.Counter(grams.tolist())
    counts = [(start | byte, seen.get(start | byte, 0)) for byte in range(256)] + [(g, n) for g, n in seen.items() if g >> 8 != start >> 8]
    model = {r.gram: r.score for r in context_tree.build_model(spark.createDataFrame(counts, "gram long, n long")).collect()}
    assert abs(sum(10 ** model[start | byte] for byte in range(256)) - 1) < 1e-9
    assert model[start | ord("t")] > model[start | ord("q")]
    # A word is likelier after the one that it always follows.
    pairs = [(k, "salt pepper " * 20 + "milk honey " * 20) for k in range(1, 30)]  # made-up texts
    asked = [(100, "salt pepper salt pepper"), (101, "salt honey salt honey")]
    found = {r.doc_id: r.score for r in context_tree.score_documents(spark.createDataFrame([*pairs, *asked], "doc_id long, text string")).collect()}
    assert found[100] > found[101] + 1
    rows = context_tree.score_documents(odd).collect()
    assert len(rows) == len(odd_rows()) and all(r.score < 0 and r.n_tokens == len(re.findall(r"[^ \t-\r]+", dict(x[:2] for x in odd_rows())[r.doc_id] or "")) + 1 for r in rows)
    assert context_tree.score_documents(empty).count() == 0


def test_blocks_of_long_words_stay_small(spark):
    """A block's text is bounded, however few words it has."""
    texts = [(i, f"Made up {chr(97 + i) * 3_000_000}") for i in range(12)]  # made-up words of 3 MB each
    blocks = context_tree.code_blocks(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).select("doc_id", "sizes").collect()
    assert [i for r in blocks for i in r.doc_id] == [*range(12)] and {n for r in blocks for n in r.sizes} == {4}
    assert max(len(r.doc_id) for r in blocks) * 3_000_000 < 2 * context_tree.BLOCK_BYTES


def test_words_are_counted_in_few_rows(spark):
    """The words of a block travel in a bounded number of rows, however many there are, and are counted over all blocks."""
    texts = [(i, " ".join(f"w{k}" for k in range(0, 9000, i))) for i in range(1, 7)]  # made-up words
    blocks = context_tree.code_blocks(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).cache()
    found = context_tree._word_counts(blocks).collect()
    assert len(found) <= context_tree.SHARES * blocks.count()
    trained = collections.Counter(w for i, text in texts if zlib.crc32(str(i).encode()) % 10 for w in [*text.split(), "\n"])
    assert (sum(r.tokens for r in found), sum(r.types for r in found)) == (trained.total(), len(trained))
    for b in blocks.collect():
        n = [n for r in sorted(found, key=lambda r: r.share) if r.block == b.block for n in r.n]
        assert sorted(n) == sorted(trained[bytes(w).decode()] for w in b.words)
    scored = context_tree.score_documents(spark.createDataFrame(texts, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.n_known for r in scored} == {i: sum(w in trained for w in [*text.split(), "\n"]) for i, text in texts}


def test_notices_are_found_in_whole_texts(spark, odd, empty):
    docs = [(i, f"{prose(i, 40 * i)} {text} {prose(i + 50, 30)}") for i, text in enumerate(license_scan.NOTICES.values())]
    got = {(r.doc_id, r.notice) for r in license_scan.find_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {*enumerate(license_scan.NOTICES)} <= got
    assert license_scan.find_notices(odd).count() == license_scan.find_notices(empty).count() == 0


def test_the_best_matching_notice_wins_its_place(spark):
    texts = [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "This work is licensed under the GNU General Public License, version 2.",
        "Copyright the authors. All rights reserved.",
    ]
    docs = spark.createDataFrame([(i, f"{prose(i, 50)} {text} {prose(i + 50, 30)}") for i, text in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.notice) for r in license_scan.find_notices(docs).collect()} == {(0, "CC-BY-SA-4.0"), (1, "GPL-2.0"), (2, "All rights reserved")}


def test_a_dropped_toxicity_model_is_freed_at_once():
    model = toxicity.SentenceModel({1: 0.5}, 0.0)
    model.score("some words to remember")
    memo = weakref.ref(model._of_word)
    gc.disable()
    try:
        del model
        assert memo() is None
    finally:
        gc.enable()


def test_toxicity_passes_over_texts_that_do_not_fit(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_CHARS", 30_000)
    # Made-up insults stand for toxic words; the first text alone is over the bound.
    texts = [prose(0, 20_000), *(prose(i, 10) + (" you blorp. " if i % 4 == 1 else ". ") for i in range(1, 200))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    labels = spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(200)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels).score("you blorp") > toxicity.THRESHOLD


def test_toxicity_learns_sentences_from_document_labels(spark, odd, empty):
    # Made-up insults stand for toxic words.
    texts = [prose(i, 60) + (f". You blorp{('ed', 'er', 's')[i % 3]} fool. " if i % 4 == 0 else ". ") + prose(i + 999, 40) for i in range(600)]
    model = toxicity.fit(texts[:400], [int(i % 4 == 0) for i in range(400)])
    assert np.mean([(model.score(t) >= toxicity.THRESHOLD) == (i % 4 == 0) for i, t in enumerate(texts[400:], 400)]) > 0.97
    assert "blorp" in toxicity.sentences(texts[404])[int(model.sentence_scores(texts[404]).argmax())]
    rows = toxicity.score_documents(odd, model).collect()
    assert len(rows) == len(odd_rows()) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert toxicity.keep_clean(odd, model).columns == odd.columns
    assert toxicity.score_documents(empty, toxicity.fit([], [])).count() == 0


def test_articles_are_extracted_without_their_surroundings(spark):
    def page(k: int, name: str = "article") -> str:
        body = "".join(f"<p>{prose(k * 10 + j, 30)}<br>R&amp;D <b>x</b></p>" for j in range(3))
        return f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav><{name}><h1>Title {k}</h1>{body}</{name.split()[0]}><footer>&copy; us</footer></body></html>"

    labeller = main_text.train([page(k) for k in range(60)])
    pages = [(1, "u", page(77)), (2, "u", page(78, 'div class="content"')), (3, None, None), (4, "u", ""), (5, "u", "<p"), (6, "u", "<nav>menu</nav>")]
    got = {r.page_id: r for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string"), labeller).collect()}
    for k in (77, 78):
        assert got[k - 76].text == "\n".join([f"Title {k}", *(f"{prose(k * 10 + j, 30)} R&D x" for j in range(3))])
    assert got[1].n_chars == len(got[1].text) and got[3].text == got[4].text == got[6].text == ""


def test_articles_after_long_menus_are_learnt():
    menu = "".join(f"<li>{prose(j, 2)}</li>" for j in range(80))
    page = [f"<body><ul class='menu'>{menu}</ul><article><p>{prose(k, 40)}</p><p>{prose(k + 500, 40)}</p></article><footer>us</footer></body>" for k in range(41)]
    labeller = main_text.train(page[:40])
    found = main_text.blocks(page[40])
    assert [b.text for b, p in zip(found, labeller.label([main_text.vectors(found)])[0]) if p >= 0.5] == [prose(40, 40), prose(540, 40)]


def test_pages_without_articles_are_read_by_their_layout(spark):
    # Made-up pages, none of which marks its article.
    pages = [(k, "u", f"<div class='header'><p>{prose(k, 3)}</p></div><div class='content'><p>{prose(k + 50, 60)}</p></div><div class='footer'><p>us</p></div>") for k in range(20)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = main_text.extract(table, main_text.train_on_table(table)).collect()
    assert len(got) == 20 and sum(r.text == prose(r.page_id + 50, 60) for r in got) >= 16


@pytest.mark.parametrize("part", ["a<b ", "<b '", "<b \"' ", "<!", "<?x", "</script ", "<script>x</script ", "<div>", "<svg><g ", "<i =a", "<svg =a"])
def test_broken_pages_are_read_in_linear_time(part):
    import time

    for end in ("", ">", "'>", "/>"):
        start = time.process_time()
        main_text.blocks(part * (600_000 // len(part)) + end)
        assert time.process_time() - start < 6


@pytest.mark.parametrize(
    "hidden",
    ["<svg class='icon'/>", "<svg><path d='M0'/></svg>", "<svg><path d='M0'>", "<div><svg><g></div>", "<svg><foreignObject><p>x</p></foreignObject></svg>", "<iframe src='x' />", "<select><option>x<input>"],
)
def test_text_after_hidden_elements_stays(hidden):
    assert [b.text for b in main_text.blocks(f"<div>{hidden}<p>one</p><p>two</p></div>")] == ["one", "two"]


def test_quality_statistics_equal_a_scan(spark, odd, empty):
    docs = [*((i, t) for i, t, *_ in odd_rows()), (90, "a b c d a b c x\na b\na b\n \n \n"), (91, "z " * 500)]
    want = []
    for i, text in docs:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        windows = [*zip(words, words[1:], words[2:])]
        twice = {x for x, n in collections.Counter(windows).items() if n > 1}
        repeated = {k + j for k, x in enumerate(windows) if x in twice for j in range(3)}
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated)))
    got = quality_rules.apply_rules(spark.createDataFrame(docs, "doc_id long, text string"), []).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    assert quality_rules.apply_rules(empty, []).count() == 0


def test_decision_lists_are_learnt(spark):
    rng = np.random.default_rng(2)
    x = rng.random((900, len(quality_rules.FEATURES)))
    poor = (x[:, 1] > 0.8) | ((x[:, 3] > 0.7) & (x[:, 0] < 0.3))
    rules = quality_rules.learn_rules(x, poor)
    rejected = np.any([quality_rules._covers(rule, x) for rule in rules], axis=0)
    assert (rejected == poor).mean() > 0.97
    assert quality_rules.learn_rules(x[:0], poor[:0]) == []
