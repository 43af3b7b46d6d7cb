"""Main text of web pages by a recurrent labeller of text blocks.

A page is cut into its text blocks in page order. Each block is described by the tags, classes and ids
that it lies in, its words (both hashed) and a few measures. A bidirectional LSTM reads the whole
sequence and labels every block as article or not, so what comes before and after counts as much as
the block itself. The network is trained on generated layouts whose labels are known.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import textbytes as tb
from tessera.llm.tables import read_table

PATH_BUCKETS, WORD_BUCKETS, MEASURES = 160, 24, 4
UNITS = 16
TRAINING_PAGES = 900

# A quote opens a value only after an equals sign; elsewhere in a tag it is a letter like others.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PARTS = re.compile(r"[A-Za-z]+")
#: Elements whose content is never shown as text.
_HIDDEN = frozenset(("script", "style", "title", "noscript", "template", "svg", "textarea", "select", "iframe", "object"))
_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
#: Elements that run on within a block.
_INLINE = frozenset((
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
))
#: Opening tags that cannot stand in a drawing, so that one that is still open ends before them, except in the
#: drawing's elements that hold markup of the page.
_ENDS_DRAWING = frozenset((
    "b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2", "h3", "h4",
    "h5", "h6", "head", "hr", "i", "img", "li", "listing", "menu", "meta", "nobr", "ol", "p", "pre", "ruby", "s", "small",
    "span", "strong", "strike", "sub", "sup", "table", "tt", "u", "ul", "var",
))
_HOLDS_MARKUP = frozenset(("foreignobject", "desc", "title"))
#: An opening tag of these closes an open element of the same name in the same container.
_CLOSES_ITSELF = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))
_CONTAINERS = frozenset(("ul", "ol", "dl", "table", "div", "article", "section", "main", "aside", "body", "blockquote"))


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    link_chars: int


def _drawing_end(page: str, at: int, around: list[str]) -> int:
    """Where the svg element whose content starts at ``at`` ends: after its closing tag, or if that is missing,
    before the first tag that belongs to the page; ``around`` are the elements open there."""
    inside = ["svg"]
    for tag in _TOKEN.finditer(page, at):
        name = (tag[2] or "").lower()
        if tag[1]:
            if name in inside:
                while inside.pop() != name:
                    pass
                if not inside:
                    return tag.end()
            elif name in around or name in _INLINE:
                return tag.start()
        elif name in _ENDS_DRAWING and _HOLDS_MARKUP.isdisjoint(inside):
            return tag.start()
        elif name and name not in _VOID and not tag[3].endswith("/"):
            inside.append(name)
    return len(page)


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, white space made single and character references decoded."""
    found: list[Block] = []
    names: list[str] = []  # open block elements, and the words of their tag, class, id and role
    words: list[tuple[str, ...]] = []
    held: list[str] = []
    links = linked = at = 0

    def close() -> None:
        nonlocal linked
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                found.append(Block(tuple(w for level in words for w in level), text, linked))
            held.clear()
        linked = 0

    while at < len(page):
        tag = _TOKEN.search(page, at)
        end = tag.start() if tag else len(page)
        if end > at:
            held.append(page[at:end])
            linked += (end - at) * (links > 0)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "svg":  # unlike other hidden elements, it may close itself
            if not tag[1] and not tag[3].endswith("/"):
                at = _drawing_end(page, at, names)
        elif name in _HIDDEN and not tag[1]:
            closing = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif name in _INLINE:
            if name == "a":
                links = 0 if tag[1] else 1
        else:
            close()
            if tag[1]:
                if name in names:
                    while names.pop() != name:
                        words.pop()
                    words.pop()
                    links = 0
            elif name not in _VOID:
                if name in _CLOSES_ITSELF:
                    for i in range(len(names) - 1, -1, -1):
                        if names[i] == name:
                            del names[i:], words[i:]
                        elif names[i] not in _CONTAINERS:
                            continue
                        break
                names.append(name)
                values = " ".join(a or b or c for a, b, c in _NAMES.findall(tag[3]))
                words.append((name, *(w.lower() for w in _PARTS.findall(values))))
    close()
    return found


@lru_cache(maxsize=100_000)
def _path_buckets(path: tuple[str, ...]) -> tuple[int, ...]:
    """Buckets of all names on the path; the last ones count once more, as the innermost."""
    return tuple({crc32(w.encode()) % (PATH_BUCKETS // 2) for w in path} | {PATH_BUCKETS // 2 + crc32(w.encode()) % (PATH_BUCKETS // 2) for w in path[-3:]})


def block_vectors(pages: list[list[Block]]) -> np.ndarray:
    """One row per block of all pages: path buckets, word buckets, and measures."""
    blocks = [b for page in pages for b in page]
    out = np.zeros((len(blocks), PATH_BUCKETS + WORD_BUCKETS + MEASURES), dtype=np.float32)
    paths = [_path_buckets(b.path) for b in blocks]
    out[np.repeat(np.arange(len(blocks)), [len(p) for p in paths]), np.fromiter((x for p in paths for x in p), np.int64)] = 1
    for a, b, data, offsets in tb.slices(pa.array([x.text for x in blocks], pa.large_string())):
        starts, ends, first = tb.words(data, offsets)
        bucket = tb.span_hashes(data, starts, ends, _WORDS) % np.uint64(WORD_BUCKETS)
        row = np.repeat(np.arange(b - a), np.diff(first))
        counts = np.bincount(row * WORD_BUCKETS + bucket.astype(np.int64), minlength=(b - a) * WORD_BUCKETS).reshape(b - a, -1)
        out[a:b, PATH_BUCKETS:-MEASURES] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    size = np.array([len(x.text) for x in blocks], dtype=float)
    place = np.concatenate([np.arange(len(p)) / max(len(p), 1) for p in pages]) if blocks else np.zeros(0)
    out[:, -MEASURES:] = np.stack([np.log1p(size) / 8, np.minimum([x.link_chars for x in blocks] / np.maximum(size, 1), 1), place, np.ones(len(blocks))], axis=1)
    return out


_WORDS = tb.byte_weights(71, lower=True)
_sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """Weights of both directions (input, recurrent; four gates each) and of the output layer."""

    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray

    @classmethod
    def random(cls, seed: int) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        width = PATH_BUCKETS + WORD_BUCKETS + MEASURES
        draw = lambda n, m: (rng.standard_normal((n, m)) / np.sqrt(n)).astype(np.float32)
        inputs = [draw(width, 4 * UNITS) for _ in range(2)]
        for weights in inputs:
            weights[-1, UNITS : 2 * UNITS] += 1  # remember by default
        return cls(inputs, [draw(UNITS, 4 * UNITS) for _ in range(2)], draw(2 * UNITS + 1, 1)[:, 0])

    def forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list[list[tuple]]]:
        """Scores of padded sequences (time, page, feature), and what the backward pass needs."""
        steps, pages = mask.shape
        hidden, trace = np.zeros((steps, pages, 2 * UNITS + 1), dtype=np.float32), [[], []]
        hidden[:, :, -1] = 1
        for way in range(2):
            gates = x @ self.inputs[way]
            h = c = np.zeros((pages, UNITS), dtype=np.float32)
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                z = gates[t] + h @ self.recurrent[way]
                s = _sigmoid(z[:, : 3 * UNITS])
                i, f, o, g = s[:, :UNITS], s[:, UNITS : 2 * UNITS], s[:, 2 * UNITS :], np.tanh(z[:, 3 * UNITS :])
                m = mask[t][:, None]
                new = f * c + i * g
                trace[way].append((t, h, c, i, f, o, g, np.tanh(new), m))
                c = m * new  # padding keeps an empty state
                h = m * o * trace[way][-1][7]
                hidden[t, :, way * UNITS : (way + 1) * UNITS] = h
        return hidden, trace

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss for all weights, in the order of ``weights``."""
        hidden, trace = self.forward(x, mask)
        error = (_sigmoid(hidden @ self.output) - labels) * mask / mask.sum()
        slopes = []
        for way in range(2):
            d_gates, d_recurrent = np.zeros((*mask.shape, 4 * UNITS), dtype=np.float32), np.zeros_like(self.recurrent[way])
            dh = dc = np.zeros((mask.shape[1], UNITS), dtype=np.float32)
            own = self.output[way * UNITS : (way + 1) * UNITS]
            for t, h, c, i, f, o, g, squashed, m in reversed(trace[way]):
                dh = (dh + error[t][:, None] * own) * m
                dc = dc * m + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                d_gates[t] = dz
                d_recurrent += h.T @ dz
                dh, dc = dz @ self.recurrent[way].T, dc * f
            slopes += [np.tensordot(x, d_gates, ((0, 1), (0, 1))), d_recurrent]
        return [*slopes, np.tensordot(error, hidden, ((0, 1), (0, 1)))]

    def weights(self) -> list[np.ndarray]:
        return [self.inputs[0], self.recurrent[0], self.inputs[1], self.recurrent[1], self.output]

    def label(self, pages: list[list[Block]], together: int = 256) -> list[np.ndarray]:
        """Per page, which blocks are article text."""
        sizes = np.array([len(p) for p in pages], dtype=np.int64)
        vectors, first = block_vectors(pages), np.cumsum(sizes) - sizes
        out: list[np.ndarray] = [np.zeros(n, dtype=bool) for n in sizes]
        order = np.argsort(sizes, kind="stable")
        order, at = order[sizes[order] > 0], 0
        while at < len(order):
            # pages of like length share a pass; a very long page gets its own
            part = order[at : at + together]
            part = part[sizes[part] <= max(2 * sizes[part[0]], 64)]
            x, mask = _padded([vectors[first[p] : first[p] + sizes[p]] for p in part])
            scores = self.forward(x, mask)[0] @ self.output
            for column, page in enumerate(part.tolist()):
                out[page] = scores[: sizes[page], column] > 0
            at += len(part)
        return out


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, sequences))
    x, mask = np.zeros((steps, len(sequences), sequences[0].shape[1]), dtype=np.float32), np.zeros((steps, len(sequences)), dtype=np.float32)
    for i, sequence in enumerate(sequences):
        x[: len(sequence), i], mask[: len(sequence), i] = sequence, 1
    return x, mask


# Names that page templates commonly give to the article and to what surrounds it.
_ARTICLE_NAMES = ("content", "main", "article", "post", "entry", "story", "body", "text", "entry-content", "post-body", "article-body")
_OTHER_NAMES = {
    "menu": ("nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "toc", "pagination", "tabs"),
    "side": ("sidebar", "aside", "widget", "related", "recommended", "popular", "trending", "tags", "share", "social"),
    "notice": ("notice", "cookie", "cookies", "consent", "alert", "banner", "popup", "modal", "message", "warning"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion"),
    "form": ("form", "search", "newsletter", "subscribe", "signup", "login", "contact"),
    "comments": ("comments", "comment", "replies", "discussion", "respond", "reply", "disqus"),
    "top": ("header", "masthead", "topbar", "logo", "branding"),
    "bottom": ("footer", "copyright", "legal", "bottom"),
}
_OTHER_TAGS = {"menu": "nav", "side": "aside", "form": "form", "top": "header", "bottom": "footer", "comments": "section"}


def training_page(rng: np.random.Generator) -> tuple[str, list[bool]]:
    """A made-up page in a random layout, and which of its blocks are article text."""
    labels: list[bool] = []
    pick = lambda values: values[int(rng.integers(len(values)))]
    chance = lambda p: rng.random() < p

    def words(low: int, high: int) -> str:
        letters = "etaoinsrhldcumfpgwybvkéüñö"
        return " ".join("".join(pick(letters) for _ in range(int(rng.integers(1, 9)))) for _ in range(int(rng.integers(low, high))))

    def block(tag: str, low: int, high: int, article: bool, link: bool = False) -> str:
        labels.append(article)
        text = words(low, high)
        text = f'<a href="/x">{text}</a>' if link else f"<b>{text}" if chance(0.1) else text
        return f"<{tag}>{text}" + ("" if tag == "p" and chance(0.2) else f"</{tag}>")

    def table(article: bool) -> str:
        caption = block("caption", 1, 8, article) if chance(0.4) else ""
        cells = int(rng.integers(1, 5))
        rows = ["".join(block("th" if n == 0 and chance(0.7) else "td", 1, 6, article) for _ in range(cells)) for n in range(int(rng.integers(1, 5)))]
        return f"<table>{caption}{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"

    def named(names: tuple[str, ...]) -> str:
        return f' {pick(("class", "id"))}="{pick(names)}"'

    def other(kind: str) -> str:
        tag = _OTHER_TAGS.get(kind) if chance(0.5) else None
        name = named(_OTHER_NAMES[kind]) if tag is None or tag == "section" or chance(0.4) else ""
        tag = tag or pick(("div", "div", "section"))
        if kind == "menu" or chance(0.2):
            inner = "<ul>" + "".join(block("li", 1, 4, False, link=True) for _ in range(int(rng.integers(2, 9)))) + "</ul>"
        elif chance(0.4):
            labels.append(False)
            inner = words(2, 30)
        elif chance(0.15):
            inner = table(False)
        else:
            inner = "".join(block(pick(("p", "p", "div", "h3")), 2, 60 if kind == "comments" else 25, False) for _ in range(int(rng.integers(1, 5))))
        return f"<{tag}{name}>{inner}</{tag}>"

    def article() -> str:
        tag = pick(("article", "article", "main", "div", "section"))
        name = named(_ARTICLE_NAMES) if tag in ("div", "section") or chance(0.3) else ""
        title = block("h1", 1, 12, True) if chance(0.85) else ""
        inner = [f"<header>{title}</header>" if title and chance(0.15) else title]
        for _ in range(int(rng.integers(1, 14))):
            kind = rng.random()
            if kind < 0.07:
                inner.append(other(pick(("advert", "side", "form", "notice"))))
            elif kind < 0.12:
                inner.append("<ul>" + "".join(block("li", 2, 20, True) for _ in range(3)) + "</ul>")
            elif kind < 0.17:
                inner.append(table(True))
            elif kind < 0.2:
                inner.append("<dl>" + "".join(block("dt", 1, 4, True) + block("dd", 1, 20, True) for _ in range(int(rng.integers(1, 4)))) + "</dl>")
            elif kind < 0.23:
                inner.append(f"<figure><img src='x'>{block('figcaption', 1, 15, True)}</figure>" if chance(0.5) else block("pre", 1, 30, True))
            else:
                inner.append(block(pick(("p", "p", "p", "p", "p", "h2", "blockquote", "div")), 1, 90, True))
        if chance(0.2):
            inner.append(other("comments"))
        return f"<{tag}{name}>{''.join(inner)}</{tag}>"

    before = [other(k) for k in ("notice", "top", "menu", "advert", "form", "side") if chance(0.45)]
    body = [*before, article(), *[other(k) for k in ("comments", "side", "advert", "form", "menu", "bottom") if chance(0.45)]]
    text = "".join(body)
    return f"<html><body>{f'<div{named(("page", "wrapper", "container"))}>{text}</div>' if chance(0.3) else text}</body></html>", labels


@lru_cache(maxsize=1)
def trained_labeller(pages: int = TRAINING_PAGES, epochs: int = 12, seed: int = 73) -> BlockLabeller:
    """Train on ``pages`` generated layouts by Adam; the same weights in every run."""
    rng, model = np.random.default_rng(seed), BlockLabeller.random(seed)
    examples = []
    for _ in range(pages):
        page, labels = training_page(rng)
        examples.append((block_vectors([blocks_of(page)]), np.array(labels, dtype=np.float32)))
    examples.sort(key=lambda e: len(e[1]))
    lots = [examples[i : i + 30] for i in range(0, pages, 30)]
    weights = model.weights()
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        for lot in rng.permutation(len(lots)).tolist():
            x, mask = _padded([e[0] for e in lots[lot]])
            y, _ = _padded([e[1][:, None] for e in lots[lot]])
            step += 1
            for w, slope, m, s in zip(weights, model.gradients(x, mask, y[:, :, 0]), mean, square, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                w -= 0.01 * 0.8**epoch * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the article of each page, its blocks joined by one space.

    A null or empty html, or one without article text, gives an empty text. Pages are never cut short.
    """
    model = trained_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks_of(page.as_py() or "") for page in batch.column(2)]
            texts = [" ".join(b.text for b, keep in zip(page, kept, strict=True) if keep) for page, kept in zip(found, model.label(found), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page and its length in code points."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
