"""Extracting the article from web pages with a recurrent block labeller.

A page is read as a sequence of text blocks in page order.  Each block becomes a
vector of hashed element names, classes and words, and a bidirectional LSTM
labels every block as article or not with the whole page in view.

The labeller is trained here, on pages that say themselves what their article
is (``article`` or ``main`` elements).  Each training page is also shown with
its elements renamed and with typical surroundings added, so that the labeller
learns to do without these elements.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.storage import fitting, read_table
from routewise.llm.wordpieces import Memo

# Most pages that the labeller is trained on, and most characters and blocks of
# all of them together.  Pages are taken whole or not at all.
TRAINING_PAGES = 250
TRAINING_CHARS = 15_000_000
TRAINING_BLOCKS = 50_000

# Most blocks in a training batch, padding included.
BATCH_BLOCKS = 20_000

PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 256, 64, 12
INPUTS = PATH_BUCKETS + WORD_BUCKETS + 4

_PART = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)|<[!?]|([^<]+|<)""", re.S)
_QUOTE_OR_END = re.compile(r"""["'>]""")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is never text of the page.
HIDDEN_ELEMENTS = frozenset("script style noscript template title textarea svg iframe object select".split())
# HTML elements that can't stand in a drawing and so end one that was left open.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
# Elements of a drawing that may hold HTML.
HOLDS_HTML = frozenset(("foreignobject", "desc", "title"))
# Elements that don't end a block of text, and those without content.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements nested deeper than this lie side by side, as in browsers.
DEEPEST = 512
VOID = frozenset("area base br col embed hr img input link meta param source track".split())

# Element and class names that usually hold an article, and its surroundings.
ARTICLE_NAMES = ("article", "main", "div .content", "div .post", "div .entry-content", "div .article-body", "section .story")
SURROUNDINGS = (
    "nav", "header", "footer", "aside", "form", "div .menu", "div .navbar", "div .sidebar", "div .ad", "div .advert", "div .banner",
    "div .cookie-notice", "div .notice", "div .newsletter", "div .share", "div .related", "div .comments", "section .comments", "div .comment", "ul .breadcrumb", "div .footer", "div .header",
)


@dataclass
class Block:
    """A run of text between block-level elements, with the names of the elements around it."""

    path: tuple[str, ...]
    text: str
    linked: int


class _Reader:
    """Reads a page part by part, in time proportional to its length however broken its tags are."""

    def __init__(self, page: str):
        self._page = page
        self._last_end = page.rfind(">")
        self._searched, self._found = 0, -1
        # Quotes from which no way leads to the end of a tag.
        self._dead: set[int] = set()

    def _quote_or_end(self, at: int) -> int:
        """Where the next quote or end of a tag stands; the last answer is used again while it holds."""
        if not self._searched <= at <= self._found:
            found = _QUOTE_OR_END.search(self._page, at)
            self._searched, self._found = at, found.start() if found else len(self._page)
        return self._found

    def _end_of_tag(self, at: int) -> int | None:
        """The ``>`` that ends the tag whose name ends at ``at``; one in a quoted value doesn't."""
        passed = []
        while at <= self._last_end:
            k = self._quote_or_end(at)
            if k < len(self._page) and self._page[k] == ">":
                return k
            passed.append(k)
            closing = -1 if k in self._dead or k == len(self._page) else self._page.find(self._page[k], k + 1)
            if closing < 0:
                break
            at = closing + 1
        self._dead.update(passed)
        return None

    def read(self, at: int) -> tuple[int, str, str, str, str]:
        """The part at ``at``: where it ends, and a tag's slash, name and attributes, or a text."""
        part = _PART.match(self._page, at)
        ending, name, text = part.groups(default="")
        if name:
            end = self._end_of_tag(part.end())
            return (at + 1, "", "", "", "<") if end is None else (end + 1, ending, name, self._page[part.end() : end], "")
        if part.end() == at + 2 and not text:
            end = self._page.find(">", at) if at <= self._last_end else -1
            return (at + 1, "", "", "", "<") if end < 0 else (end + 1, "", "", "", "")
        return part.end(), "", "", "", text


def _closes_itself(attributes: str) -> bool:
    """Whether a tag ends in a slash that isn't part of an unquoted value."""
    if not attributes.endswith("/"):
        return False
    last = re.split(r"""[\s"'>]""", attributes)[-1]
    return "=" not in last[:-2] and not (len(last) > 1 and attributes[: -len(last)].rstrip().endswith("="))


def _end_of_hidden(page: str, reader: _Reader, at: int, name: str, around: set[str]) -> int:
    """Where the hidden element ends whose content begins at ``at``, as HTML has it, also if its end tag is missing.

    ``around`` has the names of the elements that it stands in.
    """
    if name != "svg":
        # Only another form field ends an open list of choices; the others go on to the end of the page.
        other = r"|(?=<(?:select|input|textarea)\b)" if name == "select" else ""
        end = re.compile(rf"</{re.escape(name)}\b{other}", re.I).search(page, at)
        if end and end.group():
            return page.find(">", end.end()) + 1 or len(page)
        return end.end() if end else len(page)
    inside, held = ["svg"], Counter(["svg"])
    while at < len(page):
        start = at
        at, ending, tag, attributes, _ = reader.read(at)
        if not tag:
            continue
        tag = tag.lower()
        if ending and held[tag]:
            last = None
            while last != tag:
                last = inside.pop()
                held[last] -= 1
            if not inside:
                return at
        elif any(held[x] for x in HOLDS_HTML):
            if not ending and tag not in VOID and not _closes_itself(attributes):
                inside.append(tag)
                held[tag] += 1
        elif tag in ENDS_DRAWING or ending and tag in around:
            return start
        elif not ending and not _closes_itself(attributes):
            inside.append(tag)
            held[tag] += 1
    return len(page)


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space folded."""
    page = page or ""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    texts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if texts and (text := " ".join(html.unescape("".join(texts)).split())):
            found.append(Block(tuple(x for _, names in stack for x in names), text, linked))
        texts.clear()
        linked = 0

    reader = _Reader(page)
    while at < len(page):
        at, ending, name, attributes, text = reader.read(at)
        if text:
            texts.append(text)
            linked += len(text) * in_link
            continue
        if not name:
            continue
        name = name.lower()
        if name in HIDDEN_ELEMENTS and not ending:
            if not _closes_itself(attributes):
                at = _end_of_hidden(page, reader, at, name, {x for x, _ in stack} | ({"a"} if in_link else set()))
        elif name == "a":
            in_link = not ending
        elif name == "br":
            texts.append(" ")
        elif name not in INLINE:
            close()
            if ending:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == name:
                        del stack[k:]
                        break
            else:
                if stack and stack[-1][0] == "p":  # a paragraph ends where the next block begins
                    stack.pop()
                if name not in VOID and not attributes.endswith("/") and len(stack) < DEEPEST:
                    named = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower().split()
                    stack.append((name, (name, *(f".{x}" for x in named))))
    close()
    return found


def _bucket(name: str, buckets: int) -> int:
    return zlib.crc32(name.encode()) % buckets


_paths = Memo(lambda x: _bucket(x, PATH_BUCKETS), 100_000)
_words = Memo(lambda x: PATH_BUCKETS + _bucket(x.lower(), WORD_BUCKETS), 100_000)


def vectors(page: list[Block]) -> np.ndarray:
    """One row for each block: hashed path and words, length, share of links, first and last block."""
    x = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(x, page):
        row[[_paths[name] for name in block.path]] = 1
        words = np.bincount([_words[word] for word in block.text.split()], minlength=PATH_BUCKETS + WORD_BUCKETS)[PATH_BUCKETS:]
        row[PATH_BUCKETS:-4] = words / max(1, words.sum())
        row[-4:-2] = min(1.0, np.log1p(len(block.text)) / 8), min(1.0, block.linked / len(block.text))
    if len(page):
        x[0, -2] = x[-1, -1] = 1
    return x


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Lstm:
    """One direction of the labeller, over a batch of sequences (time, batch, inputs)."""

    def __init__(self, random: np.random.Generator):
        self.w = random.normal(0, 0.1, (INPUTS + HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.b = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        """Hidden states; padding (mask 0) leaves the state as it was."""
        steps, batch, _ = x.shape
        given = (x.reshape(-1, INPUTS) @ self.w[:INPUTS] + self.b).reshape(steps, batch, -1)
        h = c = np.zeros((batch, HIDDEN), np.float32)
        out, self.kept = np.empty((steps, batch, HIDDEN), np.float32), []
        for t in range(steps):
            z = given[t] + h @ self.w[INPUTS:]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            if keep:
                self.kept.append((h, c, i, f, o, g, new))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out

    def backward(self, x: np.ndarray, mask: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the weights and biases, given those of the hidden states."""
        dz_all = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dw_state = np.zeros_like(self.w[INPUTS:])
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, new = self.kept[t]
            m, dh = mask[t][:, None], dh + slope[t]
            tanh = np.tanh(new)
            dnew = m * (dc + dh * o * (1 - tanh**2))
            dz = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * tanh * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
            dz_all[t] = dz
            dw_state += h.T @ dz
            dh, dc = dz @ self.w[INPUTS:].T + (1 - m) * dh, dnew * f + (1 - m) * dc
        flat = dz_all.reshape(-1, 4 * HIDDEN)
        return np.concatenate([x.reshape(-1, INPUTS).T @ flat, dw_state]), flat.sum(axis=0)


class Labeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.forth, self.back = Lstm(random), Lstm(random)
        self.out = random.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
        mask = np.zeros(x.shape[:2], np.float32)
        for k, page in enumerate(pages):
            x[: len(page), k], mask[: len(page), k] = page, 1
        return x, mask

    def _states(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        ones = np.ones((*mask.shape, 1), np.float32)
        return np.concatenate([self.forth.forward(x, mask, keep), self.back.forward(x[::-1], mask[::-1], keep)[::-1], ones], axis=2)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability that each block belongs to the article."""
        if not any(map(len, pages)):
            return [np.zeros(0)] * len(pages)
        x, mask = self._batch(pages)
        p = _sigmoid(self._states(x, mask) @ self.out)
        return [p[: len(page), k] for k, page in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], marks: list[np.ndarray], epochs: int = 12, batch: int = 24) -> None:
        """Train by Adam on pages whose blocks are marked 1 (article) or 0."""
        weights = [self.forth.w, self.forth.b, self.back.w, self.back.b, self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        random, step = np.random.default_rng(3), 0
        for _ in range(epochs):
            order = random.permutation(len(pages))
            at = 0
            while at < len(order):
                chosen = order[at : at + batch]
                while len(chosen) > 1 and len(chosen) * max(len(pages[k]) for k in chosen) > BATCH_BLOCKS:
                    chosen = chosen[: len(chosen) // 2]
                at += len(chosen)
                x, mask = self._batch([pages[k] for k in chosen])
                y = np.zeros_like(mask)
                for k, page in enumerate(chosen):
                    y[: len(marks[page]), k] = marks[page]
                states = self._states(x, mask, keep=True)
                error = (_sigmoid(states @ self.out) - y) * mask / mask.sum()
                slope = error[..., None] * self.out
                gradients = [
                    *self.forth.backward(x, mask, slope[..., :HIDDEN]),
                    *self.back.backward(x[::-1], mask[::-1], slope[::-1, :, HIDDEN:-1]),
                    np.einsum("tb,tbh->h", error, states),
                ]
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        self.forth.kept = self.back.kept = []


def _marks(page: list[Block]) -> list[int] | None:
    """1 for the blocks of a page's own ``article`` or ``main`` element; null if it has none."""
    outside = {name.split()[-1] for name in SURROUNDINGS}
    marks = [int(bool({"article", "main"} & {*x.path}) and not outside & {*x.path}) for x in page]
    return marks if any(marks) else None


def made_up_pages(random: np.random.Generator, n: int = 40) -> list[str]:
    """Pages of a usual layout, to learn from where no page tells its article from the rest."""

    def words(most: int) -> str:
        return " ".join("".join(random.choice([*"aeiounrst"], random.integers(2, 9))) for _ in range(random.integers(1, most))).capitalize()

    pages = []
    for _ in range(n):
        menu = "".join(f"<li><a href='#'>{words(4)}</a></li>" for _ in range(random.integers(3, 20)))
        article = "".join(f"<p>{words(80)}.</p>" for _ in range(random.integers(2, 15)))
        comments = "".join(f"<div class='comment'><p>{words(20)}</p></div>" for _ in range(random.integers(0, 5)))
        pages.append(
            f"<body><header><p>{words(5)}</p></header><nav><ul>{menu}</ul></nav><main><h1>{words(10)}</h1>{article}</main>"
            f"<aside><p>{words(15)}</p></aside><section class='comments'>{comments}</section><footer><p>{words(12)}</p></footer></body>"
        )
    return pages


def train(pages: list[str]) -> Labeller:
    """Train a labeller on whole pages that have an ``article`` or ``main`` element; others are skipped.

    If there is no such page, it learns from made-up ones.
    """
    random = np.random.default_rng(1)
    inputs, marks, n_blocks = [], [], 0
    for text in pages:
        page = blocks(text)
        own = _marks(page)
        if own is None or n_blocks + len(page) > TRAINING_BLOCKS:
            continue
        n_blocks += len(page)
        inputs.append(vectors(page))
        marks.append(np.array(own))
        # The same page with another element for the article and some more surroundings.
        name = tuple(ARTICLE_NAMES[random.integers(len(ARTICLE_NAMES))].split())
        varied = [(Block(tuple(y for x in b.path for y in (name if x in ("article", "main") else (x,))), b.text, b.linked), m) for b, m in zip(page, own)]
        body = varied[-1][0].path[:2]
        for _ in range(4):
            around = (*SURROUNDINGS[random.integers(len(SURROUNDINGS))].split(), ("p", "li", "div")[random.integers(3)])
            inside = name if random.random() < 0.3 else ()
            words = page[random.integers(len(page))].text.split()[: random.integers(2, 30)]
            extra = Block((*body[:2], *inside, *around), " ".join(words) or "-", 0)
            varied.insert(int(random.integers(len(varied) + 1)), (extra, 0))
        inputs.append(vectors([b for b, _ in varied]))
        marks.append(np.array([m for _, m in varied]))
    if not inputs:
        return train(made_up_pages(random))
    labeller = Labeller()
    labeller.fit(inputs, marks)
    return labeller


def train_on_table(pages: DataFrame) -> Labeller:
    """Train on at most ``TRAINING_PAGES`` pages with an article, taken in the order of a hash of their ids."""
    if pages.where("html is not null").isEmpty():
        return Labeller()  # nothing to label either
    known = pages.where(F.col("page_id").isNotNull() & F.col("html").rlike(r"(?i)<(article|main)\b"))
    # Only ids and lengths compete for the sample; the pages of those chosen follow.
    sizes = known.groupBy("page_id").agg(F.sum(F.length("html")).alias("n")).where(F.col("n") <= TRAINING_CHARS)
    sizes = sizes.orderBy(F.xxhash64("page_id")).limit(TRAINING_PAGES).collect()
    fit_in = [(sizes[k].page_id,) for k in fitting([row.n for row in sizes], TRAINING_CHARS)]
    chosen = pages.sparkSession.createDataFrame(fit_in, pages.select("page_id").schema)
    texts = known.join(F.broadcast(chosen), "page_id", "left_semi").select("page_id", "html")
    return train([row.html for row in sorted(texts.collect())])


def extract(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """Extract the article of every page.

    Returns ``page_id``, ``url``, ``text`` (its blocks in page order, one to a
    line) and ``n_chars``.  A null or empty page, or one without an article,
    has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 400):
                batch = whole.slice(at, 400)
                found = [blocks(x) for x in batch.column(2).to_pylist()]
                texts = [""] * len(found)
                order = sorted(range(len(found)), key=lambda k: len(found[k]))  # pages of like length share a batch
                start = 0
                while start < len(order):
                    size = max(1, min(64, 4000 // max(1, len(found[order[min(start + 63, len(order) - 1)]]))))
                    some = order[start : start + size]
                    for k, p in zip(some, shared.value.label([vectors(found[k]) for k in some])):
                        texts[k] = "\n".join(b.text for b, x in zip(found[k], p) if x >= 0.5)
                    start += size
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = [pages.schema[x].dataType.simpleString() for x in ("page_id", "url")]
    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = read_table(spark, data_dir, "pages")
    return extract(pages, train_on_table(pages))
