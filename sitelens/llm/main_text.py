"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks (headings, paragraphs, list items and
so on, in page order).  Each block is described by the tags, classes and ids that
lead to it and by its words, both hashed to fixed vectors.  A bidirectional LSTM
reads the whole sequence and labels every block as main text or not, so a short
paragraph between paragraphs counts otherwise than one between menu items.

**Training.**  The labels come from pages that mark their parts with HTML's own
elements: what is inside ``article`` or ``main``, but in no navigation, aside, form
or footer.  ``SAMPLE_PAGES`` such pages at most are used, or ``OWN_PAGES`` where there is none.  In half of the readings an
element is renamed to what pages without such marks use in its place, and other
boilerplate is added, so the model learns both.  It has a few thousand weights,
is trained once per job in seconds, and goes to all tasks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.tables import read_text_table

SAMPLE_PAGES = 256
SAMPLE_CHARACTERS = 30_000
HASHED = 64
HIDDEN = 12
EPOCHS = 12
PAGES_AT_ONCE = 32
#: Blocks that are labelled together, shorter pages padded to the longest; one page if it has more.
BLOCKS_AT_ONCE = 1 << 14
#: Characters of html whose blocks are held at a time, or one page if that is longer.
CHARACTERS_AT_ONCE = 4 << 20
SEED = 11

#: Elements whose text runs on in the line around it.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown.
UNSEEN = frozenset("head script style template noscript title".split())
#: Elements that can stand in a head; any other one, or text, ends a head without an end tag.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())

MAIN = frozenset(("article", "main"))
ASIDE = frozenset(("nav", "aside", "footer", "form"))
#: What pages use in place of an element: tag, class words.
STAND_INS = {
    "article": ("main", "div content", "div post body", "div entry text", "section story", "div article"),
    "nav": ("div menu", "ul navigation", "div nav links", "div breadcrumb", "header", "div header top"),
    "ad": ("div sponsored", "div banner", "div advert", "div promo", "aside", "div sidebar", "div related"),
    "footer": ("div footer", "div copyright", "div legal", "div bottom"),
}
#: Boilerplate that is put before or after the main text of a page.
ADDED = ("header", "div cookie notice", "form newsletter", "form search", "div comments", "section comment list",
         "div sidebar widget", "aside", "div alert notice", "div share social")

#: Prose and link texts of the library's own pages, for tables in which no page marks its main text.
PROSE = (
    "The bridge over the river was closed for most of the spring, and people had to take the long way to work.",
    "In the first year the garden gave little, but by the third there was enough fruit for the whole street.",
    "She said that the new timetable would help those who live outside the town and have no car.",
    "A good loaf needs time more than anything else: leave the dough in a cool place until the next morning.",
    "The museum holds letters, maps and tools from the old harbour, many of which have never been shown.",
    "When the engine is cold, check the oil first and then start it with the lever in the lower position.",
    "Most of the birds leave in September, though a few stay near the lake if the winter is mild.",
    "The team lost its lead after the break and never found a way back into the game.",
)
HEADINGS = ("A bridge reopens", "Notes from the garden", "How to bake bread", "Birds of the lake", "The old harbour")
LINKS = ("Home", "News", "About us", "Contact", "Sign in", "Products", "Next page", "Archive", "Help", "Search")
NOTICES = ("All rights reserved", "Subscribe to our newsletter", "Buy now and save", "Terms and privacy",
           "We use cookies on this site", "Read more stories like this one", "Follow us", "Your name")
OWN_PAGES = 128


class Block(NamedTuple):
    path: frozenset[str]
    text: str


class _Blocks(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.unseen = 0
        self.text: list[str] = []
        self.path: frozenset[str] = frozenset()
        self.paths: dict[frozenset[str], frozenset[str]] = {}  # each distinct path is kept once

    def finish(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append(Block(self.path, text))
        self.text = []

    def _leave(self, depth: int) -> None:
        self.unseen -= sum(tag in UNSEEN for tag, _ in self.open[depth:])
        del self.open[depth:]

    def _end_head(self) -> None:
        while self.open[-1][0] == "head":
            self._leave(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in INLINE:
            self.finish()
            for depth in range(len(self.open) - 1, 0, -1):  # a block ends an open paragraph
                if self.open[depth][0] == "p":
                    self._leave(depth)
                if self.open[min(depth, len(self.open) - 1)][0] not in INLINE:
                    break
        if tag in VOID:
            return
        names = {word for key, value in attrs if key in ("class", "id", "role") and value
                 for word in re.findall("[a-z]+", value.lower())}
        path = self.open[-1][1] | {tag} | names if tag not in INLINE else self.open[-1][1]
        self.open.append((tag, self.paths.setdefault(path, path)))
        self.unseen += tag in UNSEEN

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.finish()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._leave(depth)
                break

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self.unseen:
            if not self.text:
                self.path = self.open[-1][1]
            self.text.append(data)


def blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order, references decoded and white space made single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish()
    return parser.found


def features(page: list[Block]) -> np.ndarray:
    """One row per block: shares of its hashed path names and of its hashed words."""
    rows = np.zeros((len(page), 2 * HASHED), np.float32)
    for row, (path, text) in zip(rows, page):
        for offset, names in ((0, [p.encode() for p in path]), (HASHED, text.lower().encode().split())):
            if names:
                codes = np.fromiter(map(zlib.crc32, names), np.int64, len(names)) % HASHED
                counts = np.bincount(codes, minlength=HASHED)
                row[offset:offset + HASHED] = np.minimum(counts, 1) if offset == 0 else counts / len(names)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if len(pages) == 1:
        return pages[0][:, None], np.ones((len(pages[0]), 1, 1), np.float32)
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), 2 * HASHED), np.float32)
    there = np.zeros((longest, len(pages), 1), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], there[:len(page), i] = page, 1
    return x, there


class Labeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, rng: np.random.Generator):
        scale = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = {"out": scale(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_x": scale(2 * HASHED, 4 * HIDDEN), f"{way}_h": scale(HIDDEN, 4 * HIDDEN),
                             f"{way}_b": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}

    def _read(self, way: str, x: np.ndarray, there: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Hidden states of all blocks, read ``ahead`` or ``back``; ``steps`` gets what the gradient needs."""
        turn = 1 if way == "ahead" else -1
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        inputs, states = x @ self.weights[f"{way}_x"] + self.weights[f"{way}_b"], []
        for entry, real in zip(inputs[::turn], there[::turn]):
            gates = entry + h @ self.weights[f"{way}_h"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            new = f * c + i * g
            if steps is not None:
                steps.append((h, c, i, f, o, g, new))
            h, c = real * o * np.tanh(new) + (1 - real) * h, real * new + (1 - real) * c
            states.append(h)
        return np.stack(states)[::turn]

    def scores(self, x: np.ndarray, there: np.ndarray, steps: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        ahead, back = steps or (None, None)
        states = np.concatenate([self._read("ahead", x, there, ahead), self._read("back", x, there, back)], 2)
        return states @ self.weights["out"] + self.weights["bias"], states

    def gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all blocks of a group of pages."""
        steps = ([], [])
        score, states = self.scores(x, there, steps)
        error = (_sigmoid(score) - labels) * there[..., 0] / there.sum()
        grads = {"out": np.einsum("tb,tbh->h", error, states), "bias": error.sum(keepdims=True).reshape(1)}
        for way, kept, turn, part in (("ahead", steps[0], 1, slice(0, HIDDEN)), ("back", steps[1], -1, slice(HIDDEN, None))):
            outer = (error[..., None] * self.weights["out"][part])[::turn]
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            dgates = np.zeros((len(x), x.shape[1], 4 * HIDDEN), np.float32)
            recurrent = np.zeros_like(self.weights[f"{way}_h"])
            real = there[::turn]
            for t in range(len(x) - 1, -1, -1):
                h, c, i, f, o, g, new = kept[t]
                total = dh + outer[t]
                own, squashed = total * real[t], np.tanh(new)
                dnew = own * o * (1 - squashed ** 2) + dc * real[t]
                dgates[t] = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f),
                                            own * squashed * o * (1 - o), dnew * i * (1 - g ** 2)], 1)
                recurrent += h.T @ dgates[t]
                dh = dgates[t] @ self.weights[f"{way}_h"].T + total * (1 - real[t])
                dc = dnew * f + dc * (1 - real[t])
            grads |= {f"{way}_x": np.einsum("tbd,tbg->dg", x[::turn], dgates, optimize=True),
                      f"{way}_h": recurrent, f"{way}_b": dgates.sum((0, 1))}
        return grads

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        found = [np.zeros(0, bool)] * len(pages)
        groups: list[list[int]] = [[]]
        for i in sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i])):
            if len(groups[-1]) == PAGES_AT_ONCE or (len(groups[-1]) + 1) * len(pages[i]) > BLOCKS_AT_ONCE:
                groups.append([])
            groups[-1].append(i)
        for group in filter(None, groups):
            score, _ = self.scores(*_padded([features(pages[i]) for i in group]))
            for place, i in enumerate(group):
                found[i] = score[:len(pages[i]), place] > 0
        return found


def marked(page: list[Block]) -> np.ndarray:
    """Labels by the page's own elements."""
    return np.array([bool(b.path & MAIN) and not b.path & ASIDE for b in page], bool)


def _varied(page: list[Block], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The page as one without HTML's own marks might be, with more boilerplate."""
    renamed = {old: frozenset(str(rng.choice(new)).split()) for old, new in STAND_INS.items() if rng.random() < 0.7}
    page = [Block(frozenset(b.path - renamed.keys()).union(*(renamed[n] for n in b.path & renamed.keys())), b.text)
            for b in page]
    main = np.flatnonzero(labels)
    for _ in range(rng.integers(0, 4)):
        path = frozenset(("html", "body", *str(rng.choice(ADDED)).split(), *(["p"] if rng.random() < 0.5 else [])))
        text = page[rng.integers(len(page))].text
        at = int(main[0] if rng.random() < 0.5 else main[-1] + 1)
        page.insert(at, Block(path, text))
        labels = np.insert(labels, at, False)
        main = np.flatnonzero(labels)
    return page, labels


def own_pages(rng: np.random.Generator) -> list[str]:
    """Pages that mark their main text, put together from the library's own phrases."""
    some = lambda texts, least, most: [str(t) for t in rng.choice(texts, rng.integers(least, most + 1))]
    tagged = lambda tag, texts: "".join(f"<{tag}>{t}</{tag}>" for t in texts)
    return [f"<html><body><nav>{tagged(rng.choice(['a', 'li']), some(LINKS, 2, 6))}</nav>"
            f"<article>{tagged('h1', some(HEADINGS, 1, 1))}{tagged('p', some(PROSE, 1, 9))}</article>"
            f"<div class='ad'>{tagged('p', some(NOTICES, 1, 2))}</div>"
            f"<footer>{tagged('p', some(NOTICES, 1, 2))}</footer></body></html>" for _ in range(OWN_PAGES)]


def train(pages: list[str]) -> Labeller:
    """A labeller trained on pages that mark their main text; others among them are left out.

    Where none does, it is trained on the library's own pages.
    """
    rng = np.random.default_rng(SEED)
    model = Labeller(rng)
    known = [(page, marked(page)) for page in map(blocks, pages)]
    known = ([(page, labels) for page, labels in known if labels.any()]
             or [(page, marked(page)) for page in map(blocks, own_pages(rng))])
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    square = {k: np.zeros_like(w) for k, w in model.weights.items()}
    step = 0
    for _ in range(EPOCHS):
        shown = [_varied(*known[i], rng) if rng.random() < 0.5 else known[i] for i in rng.permutation(len(known))]
        for group in (shown[k:k + PAGES_AT_ONCE // 2] for k in range(0, len(shown), PAGES_AT_ONCE // 2)):
            x, there = _padded([features(page) for page, _ in group])
            labels = np.zeros(x.shape[:2], np.float32)
            for i, (_, own) in enumerate(group):
                labels[:len(own), i] = own
            step += 1
            for k, grad in model.gradients(x, there, labels).items():  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.999 * square[k] + 0.001 * grad ** 2
                model.weights[k] -= (0.02 * mean[k] / (1 - 0.9 ** step)
                                     / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def train_on(pages: DataFrame, html_col: str = "html") -> Labeller:
    """A labeller trained on a bounded sample of distinct ``pages``, the same one in every run.

    The pages with the smallest hashes are the sample.  Tasks send hashes first, so no
    more than the sample itself reaches the driver as text.
    """
    html = F.col(html_col)
    marked_pages = pages.where((F.length(html) <= SAMPLE_CHARACTERS) & F.lower(html).rlike("<(article|main)")).select(
        F.xxhash64(html).alias("hash"), html.alias("html"))
    hashes = [r.hash for r in marked_pages.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).collect()]
    sample = marked_pages.where(F.col("hash").isin(hashes)).groupBy("hash").agg(F.min("html").alias("html"))
    return train([r.html for r in sorted(sample.collect())])


def main_text(pages: DataFrame, model: Labeller, html_col: str = "html") -> DataFrame:
    """``pages`` with their main text in column ``text`` in place of the html.

    The blocks are joined by line feeds.  Null and empty pages have an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[str] = []
            held = batch.map(lambda html: len(html or "")).cumsum() // CHARACTERS_AT_ONCE
            for _, pages_held in batch.groupby(held.to_numpy()):
                some = [blocks(html) for html in pages_held]
                found += ["\n".join(b.text for b, kept in zip(page, labels) if kept)
                          for page, labels in zip(some, shared.value.label(some))]
            yield pd.Series(found, dtype=object)

    others = [c for c in pages.columns if c not in (html_col, "text")]
    return pages.select(*others, extracted(html_col).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = read_text_table(spark, folder, "pages")
    return main_text(pages, train_on(pages)).select("page_id", "url", "text",
                                                    F.char_length("text").cast("long").alias("n_chars"))
