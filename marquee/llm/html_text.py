"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page is read into leaf blocks in page order. Each block shows the tags and
the class and id words of its ancestors and a few properties of its text. The
field scores every block as article or not, together with how blocks of either
kind follow each other; Viterbi decoding picks the best sequence. It is trained
on pages whose main text is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices

# Elements that never hold text to read, elements without an end, and elements that stay within a line of text.
UNREAD = {"script", "style", "template", "noscript", "svg", "iframe", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# An open element of the key's kind ends when one of the values begins.
CLOSED_BY = {"p": {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
                   "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"},
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
             "head": {"body"}}

_WORD = re.compile(r"[A-Za-z][a-z]*")


# An element that begins can't close others beyond these.
FENCES = {"table", "ul", "ol", "dl", "div", "article", "section", "body"}


class _Blocks(HTMLParser):
    """Leaf blocks of a page. What is asked of the open elements is counted as they come and go, so that no tag walks through all of them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.tags: Counter[str] = Counter()
        self.marks: Counter[str] = Counter()
        self.unread = 0
        # Places in ``open`` of elements that break lines, and of those that other elements may close or that stop them.
        self.breaking: list[int] = []
        self.closable: list[int] = []
        self.blocks: list[tuple[str, set[str], int]] = []
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            block = self.open[self.breaking[-1]][0] if self.breaking else ""
            self.blocks.append((text, {*self.marks, f"in {block}"}, self.linked))
        self.text, self.linked = [], 0

    def enter(self, tag: str, marks: frozenset[str]) -> None:
        for places, holds in ((self.breaking, tag not in INLINE), (self.closable, tag in CLOSED_BY or tag in FENCES)):
            if holds:
                places.append(len(self.open))
        self.open.append((tag, marks))
        self.tags[tag] += 1
        self.marks.update(marks)
        self.unread += tag in UNREAD

    def leave(self, at: int) -> None:
        if self.breaking and self.breaking[-1] >= at:
            self.end_block()
        for places in (self.breaking, self.closable):
            while places and places[-1] >= at:
                places.pop()
        while len(self.open) > at:
            tag, marks = self.open.pop()
            self.tags[tag] -= 1
            self.unread -= tag in UNREAD
            for mark in marks:
                self.marks[mark] -= 1
                if not self.marks[mark]:
                    del self.marks[mark]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for at in reversed(self.closable):
            if tag in CLOSED_BY.get(self.open[at][0], ()):
                self.leave(at)
                break
            if self.open[at][0] in FENCES:
                break
        if tag not in INLINE:
            self.end_block()
        if tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            self.enter(tag, frozenset([f"<{tag}>", *(f".{w.lower()}" for w in _WORD.findall(names))]))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            self.leave(next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.text.append(data)
            if self.tags["a"]:
                self.linked += len(data.strip())


def blocks_of(html: str) -> list[tuple[str, set[str]]]:
    """Text and features of every leaf block of a page, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    found = []
    for text, marks, linked in parser.blocks:
        size = len(text)
        marks |= {"always", f"length {min(size, 400).bit_length()}", f"linked {2 * linked // size}"}
        marks |= {"ends a sentence"} if text[-1] in ".!?…\"”" else set()
        marks |= {"owner's mark"} if "©" in text else set()
        found.append((text, marks))
    return found


def _sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class BlockField:
    """Weights of each feature for (other, article), and of each label after each other label."""

    weights: dict[str, tuple[float, float]]
    follow: tuple[tuple[float, float], tuple[float, float]]

    def text(self, html: str | None) -> str:
        """The article blocks of a page, one per line."""
        blocks = blocks_of(html or "")
        if not blocks:
            return ""
        none = (0.0, 0.0)
        (oo, oa), (ao, aa) = self.follow
        other = article = 0.0
        back = []
        for n, (_, marks) in enumerate(blocks):
            scores = [self.weights.get(m, none) for m in marks]
            from_other = (True, True) if not n else (other + oo >= article + ao, other + oa >= article + aa)
            if n:
                other, article = max(other + oo, article + ao), max(other + oa, article + aa)
            other, article = other + sum(s[0] for s in scores), article + sum(s[1] for s in scores)
            back.append(from_other)
        label, kept = article > other, []
        for (text, _), from_other in zip(reversed(blocks), reversed(back)):
            if label:
                kept.append(text)
            label = not from_other[label]
        return "\n".join(reversed(kept))


def train(labelled: DataFrame, html_col: str = "html", text_col: str = "text", most_pages: int = 1000, steps: int = 80) -> BlockField:
    """Fit on at most ``most_pages`` pages whose main text is known, one block per line.

    Maximises the conditional likelihood of the labels with a small penalty on
    large weights, by gradient steps whose size adapts to each weight. Rows
    with a null are skipped.
    """
    rows = (labelled.where(F.col(html_col).isNotNull() & F.col(text_col).isNotNull()).select(html_col, text_col)
            .orderBy(F.xxhash64(html_col), html_col).limit(most_pages).collect())
    known: dict[str, int] = {}
    pages = [(Counter(text.split("\n")), found) for html, text in rows if (found := blocks_of(html))]
    longest = max((len(found) for _, found in pages), default=1)
    there, gold = np.zeros((len(pages), longest), bool), np.zeros((len(pages), longest, 2))
    place, mark = [], []
    for page, (main, found) in enumerate(pages):
        for t, (text, marks) in enumerate(found):
            there[page, t] = True
            gold[page, t, int(main[text] > 0)] = 1
            main[text] -= 1
            mark += [known.setdefault(m, len(known)) for m in sorted(marks)]
            place += [page * longest + t] * len(marks)

    weights, follow = np.zeros((len(known), 2)), np.zeros((2, 2))
    pairs = np.einsum("pti,ptj->ij", gold[:, :-1], gold[:, 1:])
    seen = [np.full_like(weights, 1e-6), np.full_like(follow, 1e-6)]
    for _ in range(steps if pages else 0):
        score = np.zeros((len(pages) * longest, 2))
        np.add.at(score, place, weights[mark])
        score = score.reshape(gold.shape)
        # Pages are padded to one length; a missing block passes the sums on unchanged.
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], score[:, t] + _sum(ahead[:, t - 1, :, None] + follow, 1), ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(there[:, t + 1, None], _sum(follow + (score + behind)[:, t + 1, None, :], 2), 0)
        total = _sum(ahead[:, -1], 1)[:, None, None]
        miss = (gold - np.exp(ahead + behind - total)) * there[:, :, None]
        slope, slope_follow = -0.01 * weights, pairs - 0.01 * follow
        np.add.at(slope, mark, miss.reshape(-1, 2)[place])
        both = np.exp(ahead[:, :-1, :, None] + follow + (score + behind)[:, 1:, None, :] - total[..., None])
        slope_follow -= (both * there[:, 1:, None, None]).sum((0, 1))
        for value, step, past in ((weights, slope, seen[0]), (follow, slope_follow, seen[1])):
            past += step ** 2
            value += 0.3 * step / np.sqrt(past)
    return BlockField({m: tuple(weights[i].tolist()) for m, i in known.items()}, tuple(tuple(r) for r in follow.tolist()))


def extract_text(pages: DataFrame, model: BlockField, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of its whole html as column ``name`` in place of ``html_col``.

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by a line feed. Null html and pages without an
    article give an empty text. An input column called ``name`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html_col, name)]
    pages = pages.select(*[F.col(f"`{c}`") for c in rest], html_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, html_col):
                text = pa.array([model.text(html) for html in rows.column(html_col).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in rest), text], [*rest, name])

    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in rest]
    return pages.mapInArrow(scan, ", ".join([*fields, f"`{name}` string"]))
