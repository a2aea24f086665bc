"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks. Each block has hashed features of its tag path (names,
classes and ids of the elements around it), hashed words, and its length and share of link
text. A bidirectional LSTM in numpy reads the whole sequence and labels every block, so that a
block's neighbours on both sides count.

The model is trained on a bounded sample of pages. Their labels come from pages that mark their
parts: text in an article or main element is content, except in parts named as something else.
Such parts are also added to sampled pages and marks are left out at random, so that the model
does not lean on one mark alone. Where no page has an article or main element, all text is content
except in parts named as something else.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.llm.words import text_or_empty

#: Pages that the model is trained on at most.
TRAINING_PAGES = 256
_PATH, _WORDS, _HIDDEN = 96, 32, 12
_SIZE = _PATH + _WORDS + 3

_HIDDEN_TAGS = frozenset("head script style noscript template svg iframe object select textarea button".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var br img wbr "
    "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
    "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split()
)
#: Inline elements that stand apart from the text before them.
_SPACED = frozenset("br annotation annotation-xml mtd".split())
#: Any other element ends a head that was left open, and so does text.
_IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes style script template".split())
_CLOSED_BY_NEXT = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_CONTENT = frozenset(("article", "main"))
_OTHER = frozenset(
    "nav header footer aside form ad ads advert advertisement banner promo sponsor comment comments reply disqus "
    "sidebar menu navigation breadcrumb cookie cookies consent notice newsletter subscribe share social related "
    "login search pagination widget popup modal".split()
)


class _Blocks(HTMLParser):
    """Collects (path, text, link characters) for each run of text between block elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self._open: list[tuple[str, tuple[str, ...]]] = []
        self._text: list[str] = []
        self._links = self._hidden = self._in_link = 0
        self._path: tuple[str, ...] = ()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._path, text, self._links))
        self._text, self._links = [], 0

    def _pop(self) -> None:
        tag, _ = self._open.pop()
        self._hidden -= tag in _HIDDEN_TAGS
        self._in_link -= tag == "a"

    def _end_head(self) -> None:
        if self._open and self._open[-1][0] == "head":
            self._pop()

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _SPACED and self._text:
            self._text.append(" ")
        if tag not in _INLINE:
            self._end_block()
            while self._open and self._open[-1][0] in _INLINE:
                self._pop()
            while self._open and self._open[-1][0] in _CLOSED_BY_NEXT:
                closers = _CLOSED_BY_NEXT[self._open[-1][0]]
                if closers is not None and tag not in closers:
                    break
                self._pop()
        if tag not in _VOID:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self._open.append((tag, (tag, *re.findall(r"[a-z]+", names.lower()))))
            self._hidden += tag in _HIDDEN_TAGS
            self._in_link += tag == "a"

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._end_block()
        if any(name == tag for name, _ in self._open):
            while self._open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self._hidden:
            if not self._text:
                self._path = tuple(x for tag, names in self._open if tag not in _INLINE for x in names)
            self._text.append(data)
            self._links += len(data) * (self._in_link > 0)


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Text blocks in page order, white space as one space and character references decoded."""
    parser = _Blocks()
    parser.feed(html)
    if re.match(r"<[a-zA-Z/!?]", parser.rawdata):
        parser.rawdata = ""  # the page ends inside a tag
    parser.close()
    parser._end_block()
    return parser.blocks


@lru_cache(1 << 16)
def _bucket(word: str) -> int:
    return crc32(word.lower().encode("utf-8", "replace")) % _WORDS


def _features(blocks) -> np.ndarray:
    out = np.zeros((len(blocks), _SIZE), np.float32)
    for row, (path, text, links) in zip(out, blocks):
        for name in path:
            row[crc32(name.encode()) % _PATH] = 1
        words = [_bucket(word) for word in text.split(" ")]
        row[_PATH:-3] = np.bincount(words, minlength=_WORDS) / len(words)
        row[-3:] = np.log1p(len(text)) / 8, links / len(text), 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        h = _HIDDEN
        self.weights = {}
        for way in "fb":
            self.weights[f"x{way}"] = rng.normal(0, 0.1, (_SIZE, 4 * h)).astype(np.float32)
            self.weights[f"h{way}"] = rng.normal(0, 0.1, (h, 4 * h)).astype(np.float32)
            self.weights[f"o{way}"] = rng.normal(0, 0.1, h).astype(np.float32)
        self.weights["o"] = np.zeros(1, np.float32)

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str):
        """States of one direction; ``x`` is (time, page, feature) and steps outside the mask keep the state."""
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        h = c = np.zeros((x.shape[1], _HIDDEN), np.float32)
        inputs = x @ self.weights[f"x{way}"]
        states, kept = np.zeros((*x.shape[:2], _HIDDEN), np.float32), []
        for t in steps:
            i, f, o, g = np.split(inputs[t] + h @ self.weights[f"h{way}"], 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f + 1), _sigmoid(o), np.tanh(g)
            m = mask[t][:, None]
            new = m * (f * c + i * g) + (1 - m) * c
            kept.append((t, h, c, i, f, o, g, np.tanh(new)))
            h = m * o * kept[-1][-1] + (1 - m) * h
            c = new
            states[t] = h
        return states, kept

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        w = self.weights
        return _sigmoid(self._read(x, mask, "f")[0] @ w["of"] + self._read(x, mask, "b")[0] @ w["ob"] + w["o"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over all blocks."""
        w, out = self.weights, {}
        read = {way: self._read(x, mask, way) for way in "fb"}
        guess = _sigmoid(read["f"][0] @ w["of"] + read["b"][0] @ w["ob"] + w["o"])
        error = (guess - labels) * mask / mask.sum()
        out["o"] = error.sum(keepdims=True).reshape(1)
        for way, (states, kept) in read.items():
            out[f"o{way}"] = np.einsum("tb,tbh->h", error, states)
            out[f"x{way}"], out[f"h{way}"] = np.zeros_like(w[f"x{way}"]), np.zeros_like(w[f"h{way}"])
            dh = dc = np.zeros_like(states[0])
            for t, h, c, i, f, o, g, squashed in reversed(kept):
                m = mask[t][:, None]
                dh = dh + error[t][:, None] * w[f"o{way}"]
                dc_in = dc + m * dh * o * (1 - squashed**2)
                dz = m * np.concatenate(
                    [dc_in * g * i * (1 - i), dc_in * c * f * (1 - f), dh * squashed * o * (1 - o), dc_in * i * (1 - g**2)],
                    axis=1,
                )
                out[f"x{way}"] += x[t].T @ dz
                out[f"h{way}"] += h.T @ dz
                dh = dz @ w[f"h{way}"].T + (1 - m) * dh
                dc = m * dc_in * f + (1 - m) * dc
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], mask[: len(page), i] = page, 1
    return x, mask


def _lesson(rng: random.Random, html: str, marked: bool = True):
    """A page as blocks and labels, with parts added and marks left out; None if it has no text or should be marked."""
    blocks = page_blocks(html)
    if not blocks or marked and not any(_CONTENT & set(path) for path, _, _ in blocks):
        return None
    labelled = [(b, (not marked or bool(_CONTENT & set(b[0]))) and not _OTHER & set(b[0])) for b in blocks]
    vocabulary = " ".join(text for _, text, _ in blocks).split()
    for _ in range(rng.randrange(4)):
        name = rng.choice(sorted(_OTHER))
        at = rng.randrange(len(labelled) + 1)
        inside = rng.random() < 0.4
        for _ in range(rng.randrange(1, 4)):
            text = " ".join(rng.choices(vocabulary, k=rng.randrange(1, 40)))
            path = ("html", "body", *["article"] * inside, "div", name, rng.choice(["p", "div", "li"]))
            labelled.insert(at, ((path, text, len(text) * (rng.random() < 0.3)), False))
    if rng.random() < 0.3:
        labelled = [((tuple("div" if x in _CONTENT else x for x in path), *rest), y) for (path, *rest), y in labelled]
    return labelled


def train(pages: list[str], rounds: int = 20, seed: int = 0) -> Labeller:
    """Fit a labeller on marked pages (Adam on batches of pages). Equal pages give equal models.

    Without marked pages it learns from the other named parts, and without any text it keeps every block.
    """
    rng, model = random.Random(seed), Labeller(seed)
    lessons = [x for html in pages for x in [_lesson(rng, html)] if x]
    lessons = lessons or [x for html in pages for x in [_lesson(rng, html, marked=False)] if x]
    if not lessons:
        model.weights |= {k: np.zeros_like(model.weights[k]) for k in ("of", "ob")} | {"o": np.ones(1, np.float32)}
    data = [np.column_stack([_features([b for b, _ in x]), [y for _, y in x]]).astype(np.float32) for x in lessons]
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for _ in range(rounds):
        rng.shuffle(data)
        for i in range(0, len(data), 32):
            x, mask = _padded(data[i : i + 32])
            step += 1
            for k, g in model.gradients(x[..., :-1], mask, x[..., -1]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = 0.02 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                model.weights[k] -= (rate * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return model


def label_pages(model: Labeller, pages: list[str]) -> list[str]:
    """The main text of each page: its content blocks, joined by line feeds."""
    blocks = [page_blocks(html) for html in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    for a in range(0, len(order), 128):
        group = order[a : a + 128]
        x, mask = _padded([_features(blocks[i]) for i in group])
        chosen = model.predict(x, mask) > 0.5
        for k, i in enumerate(group):
            out[i] = "\n".join(text for (_, text, _), keep in zip(blocks[i], chosen[:, k]) if keep)
    return out


def training_sample(pages: DataFrame) -> list[str]:
    """At most ``TRAINING_PAGES`` different pages, those with marked content first, the same ones for the same table.

    They are chosen by their hashes, so that no other page reaches the driver.
    """
    unmarked = ~F.col("html").rlike(r"(?i)<(article|main)[\s/>]")
    hashed = pages.select("html", F.xxhash64("html").alias("hash"))
    known = hashed.where(F.col("html").rlike(r"\S")).select(unmarked.alias("unmarked"), "hash").distinct()
    chosen = [r.hash for r in known.orderBy("unmarked", "hash").limit(TRAINING_PAGES).collect()]
    found = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).collect()
    html = {r.hash: r.html for r in found}
    return [html[h] for h in chosen]


def extract_text(pages: DataFrame, model: Labeller, html: str = "html") -> DataFrame:
    """``pages`` as struct ``row`` with the main ``text``; a null page has none."""

    @F.pandas_udf(T.StringType())
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [label_pages(model, list(batch[i : i + 512])) for i in range(0, len(batch), 512)]
            yield pd.Series([text for part in parts for text in part], dtype=object)

    return pages.select(F.struct("*").alias("row"), main_text(text_or_empty(html)).alias("text"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its main text."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    found = extract_text(pages, train(training_sample(pages)))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))
