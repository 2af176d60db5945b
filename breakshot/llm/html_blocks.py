"""Text blocks of a web page with the elements around them, and invented pages to learn from."""

from __future__ import annotations

import random
import re
import zlib
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

HIDDEN = {"head", "title", "script", "style", "template", "noscript", "svg", "iframe", "object", "canvas"}
# Elements that can stand in a head; any other one begins the body, even if the head was never closed.
HEAD_PARTS = {"html", "head", "title", "base", "basefont", "bgsound", "link", "meta", "script", "style", "template", "noscript", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img",
}
# Elements that end when another of their kind begins, up to the nearest of these containers.
SELF_ENDING = {"p": {"div", "article", "section", "td", "li", "body"}, "li": {"ul", "ol"}, "option": {"select"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

PATH_SLOTS, WORD_SLOTS = 1024, 64
# Names also count by their pieces of so many letters, so that a compound is known by its parts.
PIECE = 4
WIDTH = PATH_SLOTS + WORD_SLOTS + 3


@dataclass
class Block:
    """A run of text in one block-level element."""

    path: tuple[str, ...]
    text: str
    linked: int


class Blocks(HTMLParser):
    """Collects ``Block`` rows in page order.  Elements that were never closed end with their parent."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.depth = dict.fromkeys(("p", "a", "hidden"), 0)
        self.parts: list[str] = []
        self.linked = 0
        self.found: list[Block] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(tuple(names for tag, names in self.open if tag not in INLINE), text, self.linked))
        self.parts, self.linked = [], 0

    def leave(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        if any(tag not in INLINE for tag, _ in self.open[place:]):
            self.end_block()
        self.count(self.open[place:], -1)
        del self.open[place:]

    def count(self, elements: list[tuple[str, str]], by: int) -> None:
        for tag, _ in elements:
            kind = "hidden" if tag in HIDDEN else tag
            if kind in self.depth:
                self.depth[kind] += by

    def end_head(self) -> None:
        """Close a head that is the innermost open element."""
        while self.open and self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self.end_head()
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
        else:
            self.end_block()
            if tag not in VOID and self.depth["p"]:
                self.end_previous("p")
            if tag in SELF_ENDING:
                self.end_previous(tag)
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, f"{tag} {named}".strip()))
            self.count(self.open[-1:], 1)

    def end_previous(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.leave(place)
                return
            if self.open[place][0] in SELF_ENDING[tag]:
                return

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.leave(place)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.depth["hidden"]:
            self.parts.append(data)
            if self.depth["a"]:
                self.linked += len(data)


def slot(word: str, slots: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % slots


class WordSlots(dict):
    """The slot of each word, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = place = slot(word, WORD_SLOTS)
        return place


class Vectors:
    """Turns blocks into rows of numbers: hashed path names, hashed words, length and links."""

    def __init__(self) -> None:
        self.words = WordSlots()
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def path(self, path: tuple[str, ...]) -> np.ndarray:
        if path not in self.paths:
            if len(self.paths) > 50_000:
                self.paths.clear()
            row = np.zeros(PATH_SLOTS, np.float32)
            for element in path:
                tag, *names = element.split(" ")
                row[slot(f"<{tag}>", PATH_SLOTS)] = 1
                for name in names:
                    for part in NAME_PARTS.findall(name):
                        row[slot(part.lower(), PATH_SLOTS)] = 1
                        for start in range(len(part) - PIECE + 1):
                            row[slot(f"~{part[start : start + PIECE].lower()}", PATH_SLOTS)] = 0.5
            self.paths[path] = row
        return self.paths[path]

    def rows(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), WIDTH), np.float32)
        for row, block in zip(out, blocks, strict=True):
            row[:PATH_SLOTS] = self.path(block.path)
            words = block.text.lower().split()
            counts = np.bincount(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)), minlength=WORD_SLOTS)
            row[PATH_SLOTS:-3] = counts / len(words)
            row[-3:] = np.log1p(len(words)) / 3, block.linked / len(block.text), block.text[-1] in ".!?"
        return out


# Names that sites give to the parts of a page.
MAIN_NAMES = "article post entry content story main text body post-content entry-content article-body story-text page-content blog-post".split()
OTHER_PARTS = {
    "nav": "nav navbar menu main-menu navigation breadcrumb breadcrumbs topnav links toc pagination pager tabs",
    "header": "header site-header masthead topbar branding logo banner top",
    "footer": "footer site-footer copyright legal colophon bottom imprint",
    "aside": "sidebar side widget related recommended trending popular tags aside more-stories",
    "div": "ad ads advert advertisement sponsor sponsored promo promotion adsense banner-ad cookie cookie-notice consent notice alert popup modal "
           "overlay gdpr share social follow newsletter subscribe signup paywall",
    "form": "search login contact newsletter-form signup subscribe-form feedback poll",
    "section": "comments comment comment-list reader-comments replies reply discussion disqus responses respond",
}
SYLLABLES = "an be co de er fi go ha in jo ka le mi no or pa qu re st to un ve wa ex yo za tion ing ed".split()


def sentence(rng: random.Random, low: int, high: int) -> str:
    """Invented words; only their number matters."""
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    if rng.random() < 0.1:
        words = words[:1] * len(words)
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "!", "", "?"])


def invented_page(rng: random.Random) -> tuple[list[Block], list[bool]]:
    """The blocks of a made-up page, and which of them are its main text."""
    blocks: list[Block] = []
    labels: list[bool] = []

    def add(path: list[str], low: int, high: int, main: bool, links: float = 0.0) -> None:
        text = sentence(rng, low, high)
        blocks.append(Block(tuple(path), text, int(links * len(text))))
        labels.append(main)

    def other(outer: list[str], kind: str | None = None) -> None:
        kind = kind or rng.choice([*OTHER_PARTS])
        name = rng.choice(OTHER_PARTS[kind].split())
        tag = rng.choice([kind, kind, "div", "section" if kind != "header" else "div", "ul" if kind in ("nav", "section") else "div"])
        # Parts may have telling tags, telling names or both.
        here = [*outer, tag if tag == kind and kind not in ("div", "section") and rng.random() < 0.4 else f"{tag} {name}{rng.choice(['', '', *SYLLABLES])}"]
        if tag == "ul":
            here.append("li")
        if kind == "nav":
            for _ in range(rng.randint(2, 9)):
                add([*here, "ul", "li"], 1, 4, False, 1.0)
        elif kind == "section" or rng.random() < 0.3:
            for _ in range(rng.randint(1, 5)):
                add([*here, *rng.choice([[], ["p"], ["div", "p"], ["ul", "li"], ["h3"], [f"div {name}"]])], 2, 60, False, 0.1 * rng.random())
        elif kind in ("header", "footer", "aside"):
            for _ in range(rng.randint(1, 3)):
                add([*here, *rng.choice([[], ["p"], ["h1"], ["h2"], ["h3"], ["div"], ["ul", "li"]])], 1, 25, False, 0.5 * rng.random())
        else:
            add([*here, *rng.choice([[], ["p"], ["div"]])], 1, 40, False, rng.random() * 0.5)

    outer = ["html", "body", *rng.choice([[], [], ["div wrapper"], ["div page", "div container"], ["div row"]])]
    if rng.random() < 0.5:
        other(outer, "header")
    for _ in range(rng.randint(0, 4)):
        other(outer)
    plain = rng.random()
    tag = rng.choice(["article", "article", "main", "div", "section"])
    here = [*outer, *rng.choice([[], [], ["main"], ["div col"]]), tag if plain < (0.6 if tag in ("article", "main") else 0.3) else f"{tag} {rng.choice(MAIN_NAMES)}"]
    if rng.random() < 0.85:
        # A header inside an article element holds its title; any other belongs to the site.
        add([*here, *rng.choice([["h1"]] * 4 + [["h2"]] * 3 + [["header", "h1"]] * (tag == "article"))], 1, 14, True)
    for _ in range(rng.randint(1, 10)):
        if rng.random() < 0.08:
            other(here)
        kind = rng.choice([["p"]] * 8 + [["h2"], ["h3"], ["ul", "li"], ["ol", "li"], ["blockquote"], ["blockquote", "p"], ["pre"], ["table", "tr", "td"], ["figure", "figcaption"], ["div", "p"], ["section", "p"], []])
        add([*here, *kind], 1, 120 if rng.random() < 0.8 else 6, True, rng.random() * 0.2)
    for _ in range(rng.randint(0, 4)):
        other(here if rng.random() < 0.2 else outer)
    return blocks, labels
