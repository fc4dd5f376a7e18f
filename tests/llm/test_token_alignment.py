"""Token alignment against a link-by-link count, on texts made up here."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest
import sentencepiece
from tokenizers import Tokenizer

from routewise.llm import token_alignment
from routewise.llm.wordpieces import _byte_letters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER)]
SCHEMA = "doc_id long, text string, n_a string, pairs string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["the", "ing", "été", "zq", "Straße", "12", ",", ". ", "\n", "  ", "日本", "🙂", "'s", "\t", "<s>"]
    texts = ["".join(x + rng.choice(["", " "]) for x in rng.choices(parts, k=rng.randint(1, 60))) for _ in range(60)]
    odd = [None, "", " ", "\n\n x", "a <|endoftext|> b </s>", "aaaa" * 700, "= " * 300, "x▁y", "\x00 nul", "ﬁ é", "one two", "one two", " " * 500 + "x"]
    return texts + odd


def by_hand(texts: list[str | None]) -> dict[int, tuple]:
    a_side, b_side = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in _byte_letters().items()}

    def spelled(piece: str) -> bytes:
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    links, groups = {}, {}
    for i, text in enumerate(texts):
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        a_bytes = [bytes(byte_of[x] for x in a_side.id_to_token(k)) for k in a]
        b_bytes = [spelled(b_side.id_to_piece(k)) for k in b]
        groups[i], links[i] = [], collections.Counter()
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        at_a = at_b = end_a = end_b = 0
        group = ([], [])
        while at_a < len(a) or at_b < len(b):
            if end_a <= end_b and at_a < len(a):
                group[0].append(a[at_a])
                end_a, at_a = end_a + len(a_bytes[at_a]), at_a + 1
            else:
                group[1].append(b[at_b])
                end_b, at_b = end_b + len(b_bytes[at_b]), at_b + 1
            if end_a == end_b:
                groups[i].append(group)
                links[i].update((x, y) for x in group[0] for y in group[1])
                group = ([], [])
    held = collections.Counter(pair for x in links.values() for pair in x)
    top = collections.defaultdict(int)
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    found = {}
    for i in groups:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[i])
        found[i] = (
            sum(len(g[0]) for g in groups[i]),
            sum(len(g[1]) for g in groups[i]),
            len(groups[i]),
            links[i].total(),
            sum(n for pair, n in links[i].items() if held[pair] == top[pair[0]]),
            sum(n * held[pair] for pair, n in links[i].items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        )
    return found


@pytest.mark.parametrize(("block", "many"), [(2_000_000, 4096), (300, 3)])
def test_alignment_equals_a_count_link_by_link(spark, monkeypatch, block, many):
    texts = made_up_texts()
    # Tasks run in processes of their own, so the smaller bounds are tried on the functions alone.
    monkeypatch.setattr(token_alignment, "MANY_LINKS", many)
    expected = by_hand(texts)
    assert sum(x[0] > 0 for x in expected.values()) > 60
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    if many == 4096:
        got = token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5), *FILES).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected
        assert len(got) == len(texts)
        return
    with open(FILES[0], encoding="utf-8") as spec, open(FILES[1], "rb") as model:
        encoder = token_alignment.PairEncoder(spec.read(), model.read())
    columns, _, _ = token_alignment.Aligner(encoder).align(encoder.encode(texts))
    assert [(int(n), s) for n, s in zip(columns["n_links"], columns["groups_sha256"])] == [(x[3], x[6]) for x in expected.values()]
    assert sum(sum(x) for x in columns["times"].to_pylist()) == sum(x[3] for x in expected.values())


def test_runs_merge_like_a_counter():
    import numpy as np

    rng = np.random.default_rng(1)
    runs = [np.unique(rng.integers(0, 500, 200)) for _ in range(7)]
    merged = token_alignment.merge_runs([token_alignment.write_run(x, x % 5 + 1) for x in runs])
    counts = collections.Counter()
    for run in runs:
        counts.update({int(x): int(x) % 5 + 1 for x in run})
    keys, totals = token_alignment.read_run(merged)
    assert dict(zip(keys.tolist(), totals.tolist())) == counts and (np.diff(keys) > 0).all()


def test_tables_without_rows_or_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align_tokens(empty, *FILES).count() == 0
    bare = spark.createDataFrame([(None, None, None, None), (None, "", None, None), (None, "a word", None, None)], SCHEMA)
    assert sorted(r.n_links > 0 for r in token_alignment.align_tokens(bare, *FILES).collect()) == [False, False, True]
