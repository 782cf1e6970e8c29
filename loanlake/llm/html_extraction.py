"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks. Each block is described by the elements around it
and by its words, both hashed into short vectors. A bidirectional LSTM reads the whole sequence in
both directions and decides for every block whether it belongs to the article.

The labeller is trained on pages of the corpus itself. Pages that mark up their article give the
labels; copies in which the article is marked up in other ways, and in which further page furniture
is placed around and inside it, teach the labeller what other pages look like. Made pages stand in
where too few pages of the corpus mark up their article.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.common import read, ship_with_jobs
from loanlake.llm.hashing import hash_words

ship_with_jobs(__name__)

# So many pages train the labeller.
TRAINING_PAGES = 400
PATH_SIZE, WORD_SIZE, HIDDEN = 48, 16, 16
_CHUNK_BLOCKS = 20_000
# Control characters that mark the article in training pages.
_BEGIN, _END = "\x01", "\x02"

# Quotes enclose a value only right behind its equals sign; anywhere else they are ordinary characters.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_PART = re.compile(r"[a-z]+")
# A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"</?[a-zA-Z][^>]*\Z")

# Elements whose content is no text of the page.
UNSEEN = frozenset("script style noscript template svg math iframe object textarea select title canvas video audio".split())
RAW = frozenset("script style textarea title".split())
# Elements that leave the line of text unbroken.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# Elements without content. A head counts as one: all it may hold is unseen or empty by itself, and anything else begins
# the body, so pages may leave out its end tag.
EMPTY = frozenset("head area base br col embed hr img input link meta param source track wbr".split())
# Elements that an element of the same name closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())

# Mark-up that commonly holds articles, and mark-up that holds anything but.
ARTICLE_MARKUP = ("<article>", "<main>", '<main><article>', '<div class="content">', '<div id="main">', '<div class="post">',
                  '<div class="entry-content">', '<section class="article-body">', '<div role="main">', '<div class="story">')
FURNITURE_MARKUP = (
    "<nav>", "<header>", "<footer>", "<aside>", "<form>", "<menu>", "<dialog>", '<div class="ad">', '<div class="ads">',
    '<div class="advert">', '<div class="advertisement">', '<div class="banner">', '<div class="sponsored">', '<div class="promo">',
    '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="menu">', '<div class="navigation">',
    '<div class="breadcrumbs">', '<div class="header">', '<div class="footer">', '<div id="footer">', '<div class="notice">',
    '<div class="cookie">', '<div class="cookie-notice">', '<div class="consent">', '<div class="popup">', '<div class="modal">',
    '<div class="newsletter">', '<div class="subscribe">', '<div class="related">', '<div class="share">', '<div class="social">',
    '<div class="comments">', '<section class="comments">', '<section id="comments">', '<div class="comment">', '<ol class="comment-list">',
    '<div class="replies">', '<div class="login">', '<div class="search">', '<div role="navigation">', '<div role="banner">',
    '<div role="contentinfo">', '<div class="copyright">', '<div class="tags">', '<div class="author-bio">', '<div class="pagination">')
# The words that tell furniture apart. A header inside an article is part of it.
FURNITURE_NAMES = frozenset(word for markup in FURNITURE_MARKUP for word in re.findall(r'<(?!div|section|ol)(\w+)>|"(\w+)[-"]', markup)
                            for word in word if word) - {"header", "author", "entry"}


@dataclass
class Blocks:
    """Text blocks of some pages in order, with the mark-up around each."""

    text: list[str] = field(default_factory=list)
    path: list[tuple[str, ...]] = field(default_factory=list)
    linked: list[float] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)


def add_page(page: str, blocks: Blocks) -> None:
    """Append the non-empty text blocks of a page; white space inside a block becomes one space."""
    open_: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links = in_link = 0
    before = len(blocks.text)
    at = 0

    def close_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.text.append(text)
            blocks.path.append(tuple(name for _, names in open_ for name in names))
            blocks.linked.append(min(1.0, links / len(text)))
        parts.clear()
        links = 0

    def say(text: str) -> None:
        nonlocal links
        if text:
            parts.append(text)
            links += len(text) * (in_link > 0)

    for token in _TOKEN.finditer(page):
        if token.start() < at:
            continue
        say(page[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        name, ends = token[2].lower(), bool(token[1])
        if name in UNSEEN:
            if not ends:
                close = re.compile(rf"</{name}(?![^\s/>])[^>]*>?", re.I).search(page, at)
                # Without its end tag, a script runs to the end of the page; other elements are left open.
                at = close.end() if close else len(page) if name in RAW else at
            continue
        if name == "a":
            in_link = 0 if ends else 1
        if name in INLINE:
            continue
        if name == "br":
            say(" ")
            continue
        close_block()
        if name in EMPTY:
            continue
        if ends or name in SELF_CLOSING:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == name:
                    del open_[depth:]
                    break
                if not ends and open_[depth][0] not in SELF_CLOSING:
                    break
        if not ends:
            named = " ".join(next(filter(None, m), "") for m in _NAMES.findall(token[3])).lower() if token[3] else ""
            open_.append((name, (name, *(f".{part}" for part in _NAME_PART.findall(named)))))
    say(_CUT_TAG.sub("", page[at:]))
    close_block()
    blocks.counts.append(len(blocks.text) - before)


_VECTORS: dict[tuple[str, ...], np.ndarray] = {}


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Signed hash vector of the names on a path; nearer elements weigh the same as outer ones."""
    if path not in _VECTORS:
        if len(_VECTORS) > 50_000:
            _VECTORS.clear()
        total = np.zeros(PATH_SIZE)
        for name in set(path) - {"html", "body"}:
            total += np.random.default_rng(np.frombuffer(name.encode(), np.uint8)).choice([-1.0, 1.0], PATH_SIZE)
        _VECTORS[path] = total / 2
    return _VECTORS[path]


def vectors(blocks: Blocks) -> np.ndarray:
    """Input of the labeller: path vector, mean of the hashed word vectors, length and share of links."""
    n = len(blocks.text)
    joined = "\n".join(blocks.text) + "\n"
    codes = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(codes == 10)
    begins, words = hash_words(codes, codes > 32)
    block = np.searchsorted(ends, begins)
    count = np.maximum(np.bincount(block, minlength=n), 1)
    means = np.column_stack([np.bincount(block, ((words >> np.uint64(40 + bit)) & np.uint64(1)) * 2.0 - 1.0, minlength=n) / count
                             for bit in range(WORD_SIZE)])
    return np.hstack([np.array([_path_vector(p) for p in blocks.path]).reshape(n, PATH_SIZE), 0.15 * means,
                      np.log1p(count)[:, None] / 5, np.array(blocks.linked)[:, None], np.ones((n, 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights of the two directions (input and state to the four gates) and of the output."""

    gates: list[np.ndarray]
    out: np.ndarray


def new_labeller(seed: int = 7) -> Labeller:
    size = PATH_SIZE + WORD_SIZE + 3
    rng = np.random.default_rng(seed)
    return Labeller([rng.normal(0, 0.1, (size + HIDDEN, 4 * HIDDEN)) for _ in range(2)], rng.normal(0, 0.1, 2 * HIDDEN + 1))


def _steps(counts: np.ndarray, backwards: bool) -> list[np.ndarray]:
    """Rows read at each step, longest sequences first, so that those still running stay in front."""
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    running = np.searchsorted(-sizes, -np.arange(1, (sizes.max() if len(sizes) else 0) + 1), "right")
    return [first[:k] + (sizes[:k] - 1 - t if backwards else t) for t, k in enumerate(running)]


def _read_one_way(x: np.ndarray, steps: list[np.ndarray], gates: np.ndarray, trace: list | None = None) -> np.ndarray:
    states = np.zeros((len(x), HIDDEN))
    seen = x @ gates[:x.shape[1]]
    h = c = np.zeros((len(steps[0]) if steps else 0, HIDDEN))
    for rows in steps:
        h, c = h[:len(rows)], c[:len(rows)]
        z = seen[rows] + h @ gates[x.shape[1]:]
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        new = f * c + i * g
        if trace is not None:
            trace.append((rows, h, c, i, f, o, g, new))
        c = new
        h = o * np.tanh(c)
        states[rows] = h
    return states


def label(x: np.ndarray, counts: np.ndarray, model: Labeller) -> np.ndarray:
    """Probability of each block that it belongs to the article."""
    counts = counts[counts > 0]
    both = [_read_one_way(x, _steps(counts, back), model.gates[back]) for back in (0, 1)]
    return _sigmoid(np.hstack([*both, np.ones((len(x), 1))]) @ model.out)


def _gradient(x: np.ndarray, y: np.ndarray, counts: np.ndarray, model: Labeller) -> list[np.ndarray]:
    traces: tuple[list, list] = ([], [])
    both = [_read_one_way(x, _steps(counts, back), model.gates[back], traces[back]) for back in (0, 1)]
    top = np.hstack([*both, np.ones((len(x), 1))])
    error = (_sigmoid(top @ model.out) - y) / len(x)
    slopes = []
    for back in (0, 1):
        into = np.outer(error, model.out[back * HIDDEN:(back + 1) * HIDDEN])
        state = model.gates[back][x.shape[1]:]
        slope = np.zeros_like(model.gates[back])
        dh = dc = np.zeros((0, HIDDEN))
        for rows, h, c, i, f, o, g, new in reversed(traces[back]):
            pad = ((0, len(rows) - len(dh)), (0, 0))
            dh, dc = np.pad(dh, pad) + into[rows], np.pad(dc, pad)
            squashed = np.tanh(new)
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)])
            slope[:x.shape[1]] += x[rows].T @ dz
            slope[x.shape[1]:] += h.T @ dz
            dh, dc = dz @ state.T, dc * f
        slopes.append(slope)
    return [*slopes, top.T @ error]


def fit(x: np.ndarray, y: np.ndarray, counts: np.ndarray, steps: int = 160) -> Labeller:
    """Train by gradient descent with momentum over whole pages."""
    model = new_labeller()
    counts = counts[counts > 0]
    if not len(x):
        return model
    weights = [*model.gates, model.out]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for w, m, s, slope in zip(weights, mean, spread, _gradient(x, y, counts, model)):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            w -= 0.03 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def _closing(markup: str) -> str:
    return "".join(f"</{name}>" for name in reversed(re.findall(r"<(\w+)", markup)))


def _parted(article: str) -> list[tuple[bool, str]]:
    """An article's mark-up in order, in parts that are furniture by their names (True) and parts that are not."""
    parts, at, opened, depth = [], 0, None, 0
    for token in _TOKEN.finditer(article):
        name, ends = (token[2] or "").lower(), bool(token[1])
        if opened is None and name and not ends and name not in EMPTY:
            given = " ".join(filter(None, (value for found in _NAMES.findall(token[3]) for value in found))).lower()
            if FURNITURE_NAMES & {name, *_NAME_PART.findall(given)}:
                parts.append((False, article[at:token.start()]))
                at, opened, depth = token.start(), name, 1
        elif name and name == opened:
            depth += -1 if ends else 1
            if not depth:
                parts.append((True, article[at:token.end()]))
                at, opened = token.end(), None
    return [*parts, (opened is not None, article[at:])]


def varied_page(page: str, rng: random.Random) -> str | None:
    """A copy of a page with other article mark-up and more furniture; None if it marks up no article.

    The article's text is put between two marks, so that its blocks can be told from the others. Adverts,
    comments and other furniture inside the article stand outside the marks.
    """
    begin, end = page.find("<article"), page.rfind("</article>")
    inner = page.find(">", begin) + 1
    if begin < 0 or end < inner:
        return None
    words = re.sub(r"<[^>]*>|[<>]", " ", page[inner:end]).split() or ["text"]

    def furniture() -> str:
        markup = rng.choice(FURNITURE_MARKUP)
        items = []
        for _ in range(rng.randint(1, 4)):
            at, size = rng.randrange(len(words)), rng.choice((2, 5, 20, 60))
            items.append(rng.choice(("<p>{}</p>", "<li><a href='#'>{}</a></li>", "<div>{}</div>", "{}")).format(" ".join(words[at:at + size])))
        return f"{markup}{''.join(items)}{_closing(markup)}"

    markup = "<article>" if rng.random() < 0.4 else rng.choice(ARTICLE_MARKUP)
    parts = _parted(page[inner:end])
    breaks = [(i, m.end()) for i, (apart, text) in enumerate(parts) if not apart for m in re.finditer(r"</p>", text)]
    if breaks and rng.random() < 0.5:
        i, at = rng.choice(breaks)
        text = parts[i][1]
        parts[i:i + 1] = [(False, text[:at]), (True, furniture()), (False, text[at:])]
    article = "".join(f"<p>{_END}</p>{text}<p>{_BEGIN}</p>" if apart else text for apart, text in parts)
    around = ["".join(furniture() for _ in range(rng.randint(0, 3))) for _ in range(2)]
    return f"{page[:begin]}{around[0]}{markup}<p>{_BEGIN}</p>{article}<p>{_END}</p>{_closing(markup)}{around[1]}{page[end + 10:]}"


def training_blocks(pages: list[str], seed: int = 11) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, labels and block counts of two variations of every page that marks up its article."""
    rng, blocks = random.Random(seed), Blocks()
    for page in pages:
        for _ in range(2):
            varied = varied_page(page.replace(_BEGIN, "").replace(_END, ""), rng)
            if varied:
                add_page(varied, blocks)
    inside, labels, real = False, [], []
    for text in blocks.text:
        inside = inside and text != _END or text == _BEGIN
        labels.append(float(inside))
        real.append(text not in (_BEGIN, _END))
    # The marks are blocks of their own, which no real page has.
    kept, page = np.array(real, bool), np.repeat(np.arange(len(blocks.counts)), blocks.counts)
    return vectors(blocks)[kept], np.array(labels)[kept], np.bincount(page[kept], minlength=len(blocks.counts))


def made_pages(count: int, seed: int = 13) -> list[str]:
    """Pages of invented words with a marked article, for corpora that have too few of their own."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9))) for _ in range(2000)]

    def say(least: int, most: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(least, most)))

    return [f"<html><body><article><h1>{say(2, 8)}</h1>{''.join(f'<p>{say(5, 80)}</p>' for _ in range(rng.randint(1, 8)))}"
            "</article></body></html>" for _ in range(count)]


def train(pages: DataFrame, limit: int = TRAINING_PAGES) -> Labeller:
    """Train on the first ``limit`` pages, by hash, that mark up their article; made pages fill up what is missing."""
    marked = pages.where(F.col("html").rlike("(?s)<article[^>]*>.*</article>")).select(
        "page_id", "html", F.xxhash64("page_id", "html").alias("place"))
    # About twice as many pages as needed have a hash up to this one, so only those are sorted.
    last = int(min(1.0, 2 * limit / max(1, marked.count())) * 2 ** 64) - 2 ** 63 - 1
    chosen = marked.where(F.col("place") <= last).orderBy("place", "page_id", "html").limit(limit).collect()
    return fit(*training_blocks([row["html"] for row in chosen] + made_pages(limit - len(chosen))))


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """The article of each page: its blocks in order, joined by one space."""
    texts: list[str] = []
    at = 0
    while at < len(pages):
        blocks, first = Blocks(), at
        while at < len(pages) and (at == first or len(blocks.text) < _CHUNK_BLOCKS):
            add_page(pages[at], blocks)
            at += 1
        counts = np.array(blocks.counts)
        kept = label(vectors(blocks), counts, model) >= 0.5 if blocks.text else np.zeros(0, bool)
        start = 0
        for count in blocks.counts:
            texts.append(" ".join(t for t, keep in zip(blocks.text[start:start + count], kept[start:start + count]) if keep))
            start += count
    return texts


def extract(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """Main text of every whole page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    NULL and empty pages, and pages without an article, give an empty text.
    """
    model = model or train(pages)

    @F.pandas_udf("string")
    def article(page: pd.Series) -> pd.Series:
        return pd.Series(main_texts([p or "" for p in page], model), dtype=object)

    texts = pages.select("page_id", "url", article("html").alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract(read(spark, data_dir, "pages"))
