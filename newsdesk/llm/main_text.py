"""The main text of web pages, by a conditional random field over their text blocks.

A page becomes the sequence of its leaf blocks: runs of text that no
block-level tag interrupts. Each block is described by its ancestors' tags
and class names and by a few traits of its text. A linear-chain conditional
random field with two labels, article and other, scores whole label
sequences, and the Viterbi algorithm picks the best.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.sources.tables import read_table

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page.
RAW = frozenset("script style noscript template textarea iframe svg".split())
#: A start tag of the key closes an open element of these, unless one of the listed containers is in between.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("article aside body div footer form header main nav ol section table ul dl blockquote".split())
#: A comment, a declaration or a tag. What isn't closed reaches as far as it can, so a search never goes back over the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(>?)""", re.S)
#: The same where quotes don't pair up: a tag ends at the next bracket.
PLAIN_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(>?)""", re.S)
#: Elements nested deeper than this count as text of the last one, as in browsers.
MAX_DEPTH = 512
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
#: Words of notices and forms, which articles seldom have in a short block.
NOTICES = frozenset("© copyright cookie cookies subscribe newsletter advertisement sponsored login reply".split())


@dataclass
class Block:
    """Text between two block boundaries, its ancestors, and how much of it is in links."""
    path: tuple[str, ...]
    text: str
    linked: int


@dataclass
class _Open:
    path: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def blocks_of(page: str) -> list[Block]:
    """The leaf blocks of a page in order, with entities decoded and white space collapsed."""
    found: list[Block] = []
    stack: list[tuple[str, str]] = []
    now, links, at = _Open(), 0, 0

    def finish() -> None:
        nonlocal now
        text = " ".join(html.unescape("".join(now.parts)).split()) if now.parts else ""
        if text:
            found.append(Block(tuple(now.path), text, now.linked))
        now = _Open()

    def add(text: str) -> None:
        if text:
            if not now.path:
                now.path = [name for _, name in stack]
            now.parts.append(text)
            now.linked += len(text) if links else 0

    markup = MARKUP
    while tag := markup.search(page, at):
        if tag[2] and not tag[4]:
            if markup is PLAIN_MARKUP:
                break
            markup = PLAIN_MARKUP
            continue
        add(page[at:tag.start()])
        at = tag.end()
        name = tag[2].lower() if tag[2] else ""
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if tag[1] else 1
            elif name == "br":
                add(" ")
            continue
        finish()
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
                links = 0
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        for i in range(len(stack) - 1, -1, -1) if name in CLOSES else ():
            if stack[i][0] in CLOSES[name]:
                del stack[i:]
                break
            if stack[i][0] in SCOPES:
                break
        if name not in VOID and len(stack) < MAX_DEPTH:
            names = " ".join("".join(m) for m in NAMES.findall(tag[3])) if tag[3] else ""
            stack.append((name, f"{name} {names.lower()}".strip()))
    add(page[at:])
    finish()
    return found


def path_traits(path: tuple[str, ...]) -> list[str]:
    """Every ancestor's tag and the words of its class names; the two nearest also by place."""
    traits = {"all"}
    for i, element in enumerate(path):
        tag, _, names = element.partition(" ")
        traits.add(f"in {tag}")
        traits.update(f"named {word}" for word in WORDS.findall(names))
        if i >= len(path) - 2:
            traits.add(f"{len(path) - i} up {tag}")
    return sorted(traits)


def text_traits(block: Block) -> list[str]:
    """Length, share of links, closing punctuation, and the wording of notices."""
    size = len(block.text)
    traits = [f"size {min(size.bit_length(), 10)}", f"links {min(4, 4 * block.linked // size)}"]
    if block.text[-1] in ".!?:;\"'”»":
        traits.append("ends a sentence")
    if size < 300 and not NOTICES.isdisjoint(block.text.lower().split()):
        traits.append("notice")
    return traits


class BlockField:
    """A linear-chain conditional random field with labels 0 (other) and 1 (article).

    ``weights`` hold, for each trait, how much it speaks for label 1;
    ``moves[a][b]`` scores label b after label a.
    """

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.moves = [[0.0, 0.0], [0.0, 0.0]]
        self.paths: dict[tuple[str, ...], float] = {}

    def evidence(self, block: Block) -> float:
        """What speaks for label 1; the part that comes from the ancestors is kept for the next block."""
        known = self.paths.get(block.path)
        if known is None:
            if len(self.paths) > 50_000:
                self.paths.clear()
            known = self.paths[block.path] = sum(self.weights.get(t, 0.0) for t in path_traits(block.path))
        return known + sum(self.weights.get(t, 0.0) for t in text_traits(block))

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks together."""
        (s00, s01), (s10, s11) = self.moves
        zero, one, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            if i:
                from_zero, from_one = int(one + s10 > zero + s00), int(one + s11 > zero + s01)
                zero, one = max(zero + s00, one + s10), max(zero + s01, one + s11)
                back.append((from_zero, from_one))
            one += self.evidence(block)
        labels = [int(one > zero)] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def train(self, pages: list[tuple[list[Block], list[int]]], passes: int = 12, rate: float = 0.3) -> BlockField:
        """Raise the likelihood of the given labels, page by page, with steps that shrink for frequent traits."""
        squares: dict[str, float] = {}
        move_squares = [[1.0, 1.0], [1.0, 1.0]]
        rows = [([path_traits(b.path) + text_traits(b) for b in blocks], labels) for blocks, labels in pages if blocks]
        for _ in range(passes):
            for traits, labels in rows:
                ones, moves = self._expected([sum(self.weights.get(t, 0.0) for t in ts) for ts in traits])
                for ts, label, one in zip(traits, labels, ones):
                    step = label - one
                    for t in ts:
                        slope = step - 1e-3 * self.weights.get(t, 0.0)
                        squares[t] = squares.get(t, 0.1) + slope * slope
                        self.weights[t] = self.weights.get(t, 0.0) + rate * slope / math.sqrt(squares[t])
                for a, b in zip(labels, labels[1:]):
                    moves[a][b] -= 1
                for a in (0, 1):
                    for b in (0, 1):
                        move_squares[a][b] += moves[a][b] ** 2
                        self.moves[a][b] -= rate * moves[a][b] / math.sqrt(move_squares[a][b])
        self.paths.clear()
        return self

    def _expected(self, evidence: list[float]) -> tuple[list[float], list[list[float]]]:
        """The chance of label 1 at each block and the expected count of each move, by forward and backward sums."""
        moves = [[math.exp(x) for x in row] for row in self.moves]
        gains = [math.exp(min(30.0, max(-30.0, e))) for e in evidence]
        ahead = [(1 / (1 + gains[0]), gains[0] / (1 + gains[0]))]
        for gain in gains[1:]:
            x, y = ahead[-1]
            x, y = x * moves[0][0] + y * moves[1][0], (x * moves[0][1] + y * moves[1][1]) * gain
            ahead.append((x / (x + y), y / (x + y)))
        behind, ones, counts = (1.0, 1.0), [], [[0.0, 0.0], [0.0, 0.0]]
        for i in range(len(gains) - 1, -1, -1):
            x, y = ahead[i][0] * behind[0], ahead[i][1] * behind[1]
            ones.append(y / (x + y))
            if i:
                part = [[ahead[i - 1][a] * moves[a][b] * (gains[i] if b else 1.0) * behind[b] for b in (0, 1)] for a in (0, 1)]
                total = sum(map(sum, part))
                for a in (0, 1):
                    for b in (0, 1):
                        counts[a][b] += part[a][b] / total
                x = moves[0][0] * behind[0] + moves[0][1] * gains[i] * behind[1]
                y = moves[1][0] * behind[0] + moves[1][1] * gains[i] * behind[1]
                behind = (x / (x + y), y / (x + y))
        return ones[::-1], counts


ARTICLE, OTHER = "\ue000", "\ue001"


def labelled_pages(count: int = 400, seed: int = 3) -> list[tuple[list[Block], list[int]]]:
    """Pages of many layouts whose blocks are known to be article or other.

    Layouts vary in tags, class names, nesting and order; texts are invented
    words of any length, so that the place of a block decides where it is
    telling. Each text starts with a mark for its label, which is removed
    once the page has been split into blocks.
    """
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        end = rng.choice([".", ".", ".", "", "!", " |", "..."])
        return " ".join("".join(rng.choices("aeioutnshrdlcmü", k=rng.randint(2, 9)))
                        for _ in range(rng.randint(low, high))).capitalize() + end

    def element(tag: str, names: list[str], inner: str, plain: float = 0.15) -> str:
        if not names or rng.random() < plain and tag != "div":
            return f"<{tag}>{inner}</{tag}>"
        return f'<{tag} {rng.choice(["class", "class", "id"])}="{rng.choice(names)}">{inner}</{tag}>'

    def links(low: int, high: int) -> str:
        items = [f'<a href="/x">{OTHER}{words(1, 3)}</a>' for _ in range(rng.randint(low, high))]
        return "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if rng.random() < 0.7 else " ".join(items)

    def notes(low: int = 3, high: int = 40) -> str:
        tag = rng.choice(["p", "div", "span", ""])
        text = OTHER + words(low, high)
        return f"<{tag}>{text}</{tag}>" if tag else text

    def article() -> str:
        title = f"<h1>{ARTICLE}{words(2, 12)}</h1>"
        parts = [element("header", [], title) if rng.random() < 0.2 else title] if rng.random() < 0.9 else []
        for _ in range(rng.randint(0, 9)):
            text = ARTICLE + words(*rng.choice([(1, 6), (5, 30), (20, 120)]))
            kind = rng.random()
            parts.append(f"<p>{text}</p>" if kind < 0.6 else f"<p><b>{text}<br><p>{ARTICLE}{words(3, 50)}</p>" if kind < 0.7
                         else f"<h2>{text}</h2>" if kind < 0.8 else f"<ul><li>{text}</li><li>{ARTICLE}{words(2, 20)}</li></ul>"
                         if kind < 0.87 else f"<blockquote>{text}</blockquote>" if kind < 0.93
                         else f'<p>{text} <a href="/y">{words(1, 3)}</a></p>')
            if rng.random() < 0.07:
                parts.append(rng.choice([advert, related])())
        return "".join(parts)

    def advert() -> str:
        return element("div", ["ad", "ads", "advert", "ad-box", "advertisement", "sponsored", "promo", "banner ad"], notes())

    def related() -> str:
        return element(rng.choice(["aside", "div", "section"]), ["related", "sidebar", "widget", "share", "social", "more-links",
                                                                "tags", "breadcrumbs", "recommended"], links(2, 7) + notes(2, 25))

    def comments() -> str:
        one = [element(rng.choice(["div", "li", "article"]), ["comment", "comment-body", "reply"],
                       f"<p>{OTHER}{words(3, 70)}</p>", 0) for _ in range(rng.randint(1, 5))]
        return element(rng.choice(["section", "div", "ol"]), ["comments", "comment-list", "discussion comments", "responses"],
                       f"<h3>{OTHER}{words(1, 3)}</h3>" + "".join(one), 0)

    pages = []
    for _ in range(count):
        body = element(rng.choice(["article", "article", "article", "main", "div", "section"]),
                       ["content", "post", "entry", "article", "story", "post-content", "article-body", "main", "text"], article())
        if rng.random() < 0.3:
            body = element(rng.choice(["main", "div"]), ["main", "page", "container", "wrapper", "content"], body)
        before = [
            element("nav", ["menu", "nav", "navigation", "navbar"], links(3, 9)),
            element("div", ["menu", "nav", "topbar", "navigation"], links(3, 9)),
            element("header", ["header", "site-header", "masthead", "top"], notes(1, 8) + (links(2, 6) if rng.random() < 0.5 else "")),
            element("div", ["header", "site-header", "masthead"], notes(1, 8)),
            advert(), related(),
            element("div", ["cookie", "cookie-notice", "notice", "banner", "popup", "modal", "consent", "alert"], notes(5, 40)),
            element("form", ["search", "login", "signup"], f"<label>{OTHER}{words(1, 3)}</label><input><button>{OTHER}{words(1, 2)}</button>"),
        ]
        after = [
            element("footer", ["footer", "site-footer"], notes(2, 25) if rng.random() < 0.6 else f"{OTHER}&copy; {words(2, 20)}"),
            element("div", ["footer", "copyright", "bottom", "legal"], notes(2, 30)),
            element("form", ["newsletter", "subscribe", "contact"], f"<p>{OTHER}{words(3, 25)}</p><select><option>{OTHER}{words(1, 2)}</select>"),
            comments(), comments(), advert(), related(),
        ]
        page = (f"<html><head><title>{OTHER}{words(2, 12)}</title></head><body>"
                + "".join(rng.sample(before, rng.randint(0, 4))) + body + "".join(rng.sample(after, rng.randint(0, 4))))
        blocks = [b for b in blocks_of(page) if b.text.strip(ARTICLE + OTHER + " ")]
        labels = [int(b.text[0] == ARTICLE) for b in blocks]
        for b in blocks:
            b.text = b.text.replace(ARTICLE, "").replace(OTHER, "").strip()
        pages.append((blocks, labels))
    return pages


def extract_main_text(pages: DataFrame, model: BlockField, html_column: str = "html") -> DataFrame:
    """Add ``text``, the article blocks of each page joined by single spaces, and ``n_chars``, its code points.

    Every page is read whole. Null and empty pages and pages without an
    article have an empty text. Existing columns of those names are replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for page in batch:
                blocks = blocks_of(page)
                out.append(" ".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label))
            yield pd.Series(out, dtype=object)

    return (pages.withColumn("text", extract(F.coalesce(html_column, F.lit(""))))
            .withColumn("n_chars", F.length("text").cast("long")))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page of ``pages``."""
    model = BlockField().train(labelled_pages())
    return extract_main_text(read_table(spark, tables_dir, "pages"), model).select("page_id", "url", "text", "n_chars")
