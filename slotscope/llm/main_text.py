"""Main text of web pages by a conditional random field over their text blocks.

A page is cut into leaf blocks, the texts between block-level tags. Each block
has features of its ancestors (tags and words of their class, id and role) and
of its text. A linear-chain model with two labels, trained on labelled pages,
tells article text from menus, notices, adverts and the like.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template iframe svg textarea title select object".split())
#: Tags that an opening tag of the same group closes.
SAME_LEVEL = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
              "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Quotes hide a > only where they open a value, so a stray one doesn't.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)",
                   re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PART = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    features: list[str]


def blocks(page: str) -> list[Block]:
    """The page's leaf blocks in order, with character references decoded."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    texts: list[str] = []
    linked, at = 0, 0

    def close() -> None:
        nonlocal texts, linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            found.append(Block(text, describe(text, linked, stack)))
        texts, linked = [], 0

    links = 0
    while at < len(page):
        tag = TOKEN.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        texts.append(piece)
        linked += len(piece) if links else 0
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in INLINE:
            links = int(not tag[1]) if name == "a" else links
            continue
        if name == "br":
            texts.append(" ")
            continue
        close()
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if stack and stack[-1][0] in SAME_LEVEL.get(name, ()):
                stack.pop()
            named = " ".join("".join(m) for m in NAMES.findall(tag[3])).lower().split() if tag[3] else ()
            stack.append((name, (f"in {name}", *(feature for own in named for feature in name_features(own)))))
    close()
    return found


def name_features(name: str) -> list[str]:
    """What a class, id or role says: its last word names the thing, those before only qualify it."""
    parts = PART.findall(name)
    return [f"named {parts[-1]}", *(f"of {p}" for p in parts[:-1])] if parts else []


def describe(text: str, linked: int, stack: list[tuple[str, tuple[str, ...]]]) -> list[str]:
    words = text.count(" ") + 1
    features = {"any", f"words {min(words, 64).bit_length()}", f"links {min(4, 4 * linked // len(text))}",
                f"leaf {stack[-1][0] if stack else ''}"}
    for _, own in stack:
        features.update(own)
    if text[-1] in ".!?…":
        features.add("sentence")
    if "©" in text:
        features.add("copyright")
    return sorted(features)


def labelled_pages(count: int, seed: int = 0) -> Iterator[list[tuple[str, bool]]]:
    """Made-up pages in many layouts, as pieces of HTML and whether they are article text.

    Words are random, so that a model learns from layout and shape, not language.
    """
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))

    def prose(low: int, high: int) -> str:
        return ". ".join(words(2, 18).capitalize() for _ in range(rng.randint(low, high))) + "."

    def menu() -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 2)}</a></li>' for _ in range(rng.randint(3, 8))) + "</ul>"

    def wrap(body: str, *tags: str) -> list[str]:
        opening = rng.choice(tags)
        return [f"<{opening}>", body, f"</{opening.split()[0]}>"]

    def noise(kind: str) -> list[tuple[str, bool]]:
        p = prose(1, 3) if rng.random() < 0.5 else f"<p>{prose(1, 3)}</p>"
        made = {
            "menu": lambda: wrap(menu(), "nav", 'div class="menu"', 'div id="navbar"', 'div class="nav-links"',
                                 'div role="navigation"'),
            "header": lambda: wrap(f"<h1>{words(1, 3)}</h1><p>{words(2, 8)}</p>", "header", 'div id="header"',
                                   'div class="site-header"', 'div class="masthead"'),
            "advert": lambda: wrap(p, 'div class="ad"', 'div class="ads"', 'div class="advert"', 'div id="banner"',
                                   'div class="sponsored"', 'aside class="promo"', 'div class="advertisement"'),
            "notice": lambda: wrap(p + "<button>OK</button>", 'div class="cookie-notice"', 'div id="consent"',
                                   'div class="notice"', 'div class="cookie-banner"', 'div role="dialog"'),
            "side": lambda: wrap(f"<h3>{words(1, 3)}</h3>" + rng.choice([menu(), p]), "aside", 'div class="sidebar"',
                                 'div id="sidebar"', 'div class="related"', 'div class="widget"'),
            "form": lambda: wrap(f"<p>{words(3, 12)}</p><label>{words(1, 2)}</label><input><button>{words(1, 2)}"
                                 "</button>", "form", 'form class="newsletter"', 'form id="search"'),
            "comments": lambda: wrap("".join(f"<div><b>{words(1, 2)}</b><p>{prose(1, 4)}</p></div>" for _ in range(
                rng.randint(1, 5))), 'div class="comments"', 'section id="comments"', 'div class="comment"',
                'ol class="comment-list"', 'section class="comments"', 'div class="reader-comments"'),
            "share": lambda: wrap(menu(), 'div class="share"', 'div class="social"', 'div class="breadcrumb"'),
            "footer": lambda: wrap(f"&copy; {words(1, 2)} &middot; {prose(1, 2)}", "footer", 'div id="footer"',
                                   'div class="footer"', 'div class="site-footer"'),
        }[kind]()
        return [(x, False) for x in made]

    def body() -> list[tuple[str, bool]]:
        parts = [(f"<h1>{words(2, 12)}</h1>", True)] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.75:
                parts.append((f"<p>{prose(1, 7)}</p>", True))
            elif kind < 0.83:
                parts.append((f"<h2>{words(1, 6)}</h2>", True))
            elif kind < 0.9:
                parts.append(("<ul>" + "".join(f"<li>{words(2, 12)}</li>" for _ in range(3)) + "</ul>", True))
            elif kind < 0.94:
                parts.append((f"<blockquote>{prose(1, 3)}</blockquote>", True))
            else:
                parts += noise(rng.choice(["advert", "form", "side", "share"]))
        return parts

    for _ in range(count):
        page = [("<html><body>", False)]
        for kind in ("notice", "header", "menu", "share", "advert", "side"):
            page += noise(kind) if rng.random() < 0.5 else []
        inside = noise("comments") if rng.random() < 0.2 else []
        opening = rng.choice(["article", "article", "main", 'div class="content"', 'div class="post"', "td", "div",
                              'div class="article-body"', 'div id="main"', 'div class="entry"', 'section class="story"'])
        if rng.random() < 0.25:
            # Article classes such as header-image or has-sidebar-left mention other parts of a page.
            part = rng.choice("header footer nav menu sidebar comment ad share cookie banner".split())
            opening = f'div class="{part}-{words(1, 1)} {rng.choice(["post", "content", "story", "entry"])}"'
        page += [(f"<{opening}>", False), *body(), *inside, (f"</{opening.split()[0]}>", False)]
        for kind in ("comments", "side", "advert", "form", "share", "menu", "footer", "notice"):
            page += noise(kind) if rng.random() < 0.4 else []
        yield page


def label_blocks(page: list[tuple[str, bool]]) -> tuple[list[Block], list[int]]:
    """Blocks of a labelled page and the label of each, found by a mark in front of its texts."""
    marked = "".join(re.sub(r">([^<]+)", ">\x01\\1", ">" + part)[1:] if good and part[0] == "<" else part
                     for part, good in page)
    found = blocks(marked)
    labels = [int("\x01" in b.text) for b in found]
    return blocks(marked.replace("\x01", "")), labels


@dataclass(frozen=True)
class Chain:
    """Weights of a trained model: by feature and label, and from label to label."""

    emit: dict[str, tuple[float, float]]
    move: tuple[tuple[float, float], tuple[float, float]]

    def article(self, page: list[Block]) -> list[bool]:
        """Viterbi's best labels: whether each block is article text."""
        (m00, m01), (m10, m11) = self.move
        zero, one, came = 0.0, 0.0, []
        for i, block in enumerate(page):
            a = b = 0.0
            for name in block.features:
                if weights := self.emit.get(name):
                    a, b = a + weights[0], b + weights[1]
            if i:
                from_zero, from_one = (zero + m00 < one + m10), (zero + m01 < one + m11)
                came.append((from_zero, from_one))
                zero, one = max(zero + m00, one + m10) + a, max(zero + m01, one + m11) + b
            else:
                zero, one = a, b
        labels = [one > zero]
        for steps in reversed(came):
            labels.append(steps[labels[-1]])
        return labels[::-1] if page else []


def train(pages: list[tuple[list[Block], list[int]]], rounds: int = 100, rate: float = 0.1,
          decay: float = 1e-3) -> Chain:
    """Fit the model to labelled blocks by the gradient of their likelihood."""
    pages = [p for p in pages if p[0]]
    names = sorted({f for page, _ in pages for b in page for f in b.features})
    index = {name: i for i, name in enumerate(names)}
    longest = max(len(page) for page, _ in pages)
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, (page, labels) in enumerate(pages):
        y[i, :len(page)], real[i, :len(page)] = labels, True
        for t, block in enumerate(page):
            x[i, t, [index[f] for f in block.features]] = 1
    seen = np.eye(2)[y] * real[..., None]
    pairs = np.einsum("nta,ntb->ab", seen[:, :-1], seen[:, 1:])
    emit, move = np.zeros((len(names), 2)), np.zeros((2, 2))
    first, second = [np.zeros_like(emit), np.zeros_like(move)], [np.zeros_like(emit), np.zeros_like(move)]

    def total(scores: np.ndarray, axis: int) -> np.ndarray:
        top = scores.max(axis=axis, keepdims=True)
        return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)

    for step in range(1, rounds + 1):
        scores = (x @ emit.astype(np.float32)).astype(float)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t, None], total(ahead[:, t - 1, :, None] + move, 1) + scores[:, t],
                                   ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(real[:, t + 1, None],
                                    total(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        whole = total(ahead[:, -1], 1)[:, None, None]
        expected = np.exp(ahead + behind - whole) * real[..., None]
        both = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :] - whole[..., None]) \
            * real[:, 1:, None, None]
        slopes = [np.tensordot(x, (seen - expected).astype(np.float32), ([0, 1], [0, 1])) / len(pages) - decay * emit,
                  (pairs - both.sum(axis=(0, 1))) / len(pages) - decay * move]
        for i, (weights, slope) in enumerate(zip((emit, move), slopes)):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope ** 2
            weights += rate * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    return Chain({name: tuple(map(float, emit[i])) for name, i in index.items()},
                 tuple(tuple(map(float, row)) for row in move))


def trained_on_layouts(pages: int = 300, seed: int = 0) -> Chain:
    """A model fitted to so many made-up pages; the driver needs a few seconds for it."""
    return train([label_blocks(page) for page in labelled_pages(pages, seed)])


def main_text(pages: DataFrame, model: Chain | None = None, source: str = "html", text: str = "text") -> DataFrame:
    """(page_id, url, text) of every page: its article blocks, joined by spaces.

    White space inside a block becomes one space. Pages that are null or empty,
    or have no article text, give an empty text. Repeated rows give equal
    results. Columns other than page_id, url and ``source`` are ignored.
    """
    model = model or trained_on_layouts()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html"):
                found = blocks(page.as_py() or "")
                texts.append(" ".join(b.text for b, good in zip(found, model.article(found)) if good))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", text])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", F.col(source).alias("html")).mapInArrow(
        run, f"page_id {kind}, url string, {text} string")
