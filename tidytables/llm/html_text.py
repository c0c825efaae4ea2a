"""Main text of web pages by tree scoring.

A page becomes a tree of block elements.  Every paragraph gives points for its
length and its commas to the elements around it, less with each level; an
element's points are discounted by the share of its text that lies in links.
The best container is kept together with those siblings that also read like
text.  Menus, adverts, forms and the like never take part.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose content is not text to read.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea option "
    "svg math iframe object embed canvas audio video dialog menu datalist".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new line of text.
BLOCKS = frozenset(
    "html body main article section div header address p h1 h2 h3 h4 h5 h6 hgroup pre blockquote ul ol li dl dt dd "
    "table caption thead tbody tfoot tr td th figure figcaption details summary hr center fieldset".split()
)
# A new one of these ends an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl table figure hgroup".split())
# Words in class, id or role that mark a part as furniture of the page.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices alert popup modal overlay "
    "newsletter subscribe subscription signup login share sharing social related recommended comment comments disqus respond "
    "replies widget toolbar pagination pager search complementary contentinfo".split()
)
# Those of them whose parts may well have more text than a short article.
WORDY = frozenset("comment comments disqus respond replies cookie cookies consent gdpr newsletter subscribe subscription related".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
ARTICLES = frozenset(("article", "main"))

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S
)
ATTRIBUTE = re.compile(r"([^\s\"'=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
UNSEEN = re.compile(r"display\s*:\s*none", re.I)
WORDS = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Element:
    """A block element with the text of its own lines and what its subtree earned."""

    tag: str
    parent: int
    skipped: bool
    marks: frozenset[str] = frozenset()  # why it looks like furniture
    points: float = 0.0
    chars: int = 0
    linked: int = 0
    children: list[int] = field(default_factory=list)


def _furniture(tag: str, attributes: str, in_article: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element is surely not text to read, and the words that make it look like furniture."""
    if tag in SKIPPED or (tag == "header" and not in_article):
        return True, frozenset()
    marks = frozenset(("form",)) if tag == "form" else frozenset()
    if not attributes or tag in ("html", "body"):
        return False, marks
    named: dict[str, str] = {}
    for name, a, b, c in ATTRIBUTE.findall(attributes):
        named.setdefault(name.lower(), a or b or c)
    if tag not in ARTICLES and ("hidden" in named or named.get("aria-hidden", "").lower() == "true" or UNSEEN.search(named.get("style", ""))):
        return True, marks
    told = ["class", "id", "role"]
    if tag in HEADINGS or tag in ("p", "pre", "blockquote") or tag not in BLOCKS | {"form"}:
        if in_article:
            return False, marks
        told.remove("id")  # there an anchor, often made from the text itself
    words = frozenset(WORDS.findall(" ".join(named.get(t, "") for t in told).lower()))
    return "header" in words and not in_article and tag not in ARTICLES, marks | (words & FURNITURE)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements of a page, and its lines in page order, each with its element."""
    tree = [Element("", -1, False)]
    lines: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = [("", 0)]  # open elements: tag, block element they belong to
    text: list[str] = []
    linked, links, at, articles = 0, 0, 0, 0

    def end_line() -> None:
        nonlocal linked
        if text:
            line = " ".join(html.unescape("".join(text)).split())
            node = stack[-1][1]
            if line and not tree[node].skipped:
                lines.append((node, line))
                tree[node].chars += len(line)
                tree[node].linked += min(len(line), linked)
            text.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links, articles
        for tag, _ in stack[depth:]:
            links -= tag == "a"
            articles -= tag in ARTICLES
        del stack[depth:]

    # No tag ends after the last bracket, so none is looked for there; a comment may be left open.
    position, last = 0, page.rfind(">") + 1
    if "<!--" in page[last:]:
        page = page[: page.index("<!--", last)]
    while m := TOKEN.search(page, position, last):
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += (m.start() - at) * (links > 0)
        at = position = m.end()
        if m[0].startswith("<!--") and not m[0].endswith("-->"):
            at = position = len(page)
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        ends, attributes = m[1] or m[4], m[3] or m[6] or ""
        if ends:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if tag in BLOCKS or tag in SKIPPED or stack[depth][1] != stack[depth - 1][1]:
                    end_line()
                close(depth)
            continue
        if tag in ("script", "style", "textarea", "title", "noscript", "iframe"):  # their content holds no tags
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = position = end.end() if end else len(page)
            if tag not in ("script", "style"):
                text.append(" ")
            continue
        if tag in VOID:
            if tag == "hr":
                end_line()
            else:
                text.append(" " if tag in ("br", "img", "wbr") and tag != "wbr" else "")
            continue
        skipped, marks = _furniture(tag, attributes, articles > 0)
        if tag in BLOCKS or skipped or marks:
            end_line()
            open_tags = [t for t, _ in stack]
            if "p" in open_tags and tag in BLOCKS:  # a paragraph holds no blocks
                close(len(open_tags) - 1 - open_tags[::-1].index("p"))
            elif tag in SIBLINGS:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in SCOPES[tag]:
                        break
                    if stack[i][0] in SIBLINGS[tag]:
                        close(i)
                        break
            parent = stack[-1][1]
            tree.append(Element(tag, parent, skipped or tree[parent].skipped, marks))
            tree[parent].children.append(len(tree) - 1)
            stack.append((tag, len(tree) - 1))
        else:
            stack.append((tag, stack[-1][1]))
        links += tag == "a"
        articles += tag in ARTICLES
    if at < len(page):
        text.append(page[at:])
    end_line()
    return tree, lines


def _points(tree: list[Element], node: int, line: str) -> float:
    points = 1 + line.count(",") + line.count("、") + min(len(line) / 100, 3)
    return points * (1 - tree[node].linked / max(1, tree[node].chars))


def _skip_furniture(tree: list[Element], lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Skip the elements that look like furniture, and return the lines outside them.

    A layout is often named after a part of it, as in ``has-sidebar``.  So an
    element stays that holds an article, or most of what there is to read on a
    page whose articles hold little.
    """
    if not any(e.marks for e in tree):
        return lines
    points, chars, linked = [0.0] * len(tree), [e.chars for e in tree], [e.linked for e in tree]
    for node, line in lines:
        points[node] += _points(tree, node, line)
    has_article, has_title, in_articles = [False] * len(tree), [False] * len(tree), 0.0
    for i in range(len(tree) - 1, 0, -1):  # children follow their parents
        e, up = tree[i], tree[i].parent
        if e.tag in ARTICLES and not e.marks and not e.skipped and chars[i] and linked[i] < 0.3 * chars[i]:
            has_article[i] = True
            in_articles = max(in_articles, points[i])
        has_title[i] |= e.tag == "h1"
        points[up] += points[i]
        chars[up] += chars[i]
        linked[up] += linked[i]
        has_article[up] |= has_article[i]
        has_title[up] |= has_title[i]
    for i, e in enumerate(tree[1:], 1):
        if e.marks and e.tag not in ARTICLES and not has_article[i]:
            share = 0.9 if e.marks <= WORDY and not has_title[i] else 0.5
            e.skipped |= in_articles >= 0.2 * points[0] or points[i] <= share * points[0]
        e.skipped |= tree[e.parent].skipped
    for e in tree:
        if e.skipped:
            e.chars = e.linked = 0
    return [(node, line) for node, line in lines if not tree[node].skipped]


def _wrappers(tree: list[Element], lines: list[tuple[int, str]]) -> list[bool]:
    """Which elements only wrap one paragraph, with or without headings, beside others that do the same."""
    own = {node for node, _ in lines}
    wraps, texts = [False] * len(tree), [0] * len(tree)
    for i in range(len(tree) - 1, 0, -1):  # children follow their parents
        e = tree[i]
        wraps[i] = e.tag in ("div", "section", "center") and texts[i] == 1 and i not in own
        if not e.skipped and e.tag not in HEADINGS and (i in own or texts[i]):
            texts[e.parent] += 1 if wraps[i] or e.tag in PARAGRAPHS else 2
    beside = [0] * len(tree)
    for i, e in enumerate(tree[1:], 1):
        beside[e.parent] += wraps[i]
    for i, e in enumerate(tree[1:], 1):
        wraps[i] = wraps[i] and (beside[e.parent] > 1 or wraps[e.parent])
    return wraps


def main_text(page: str | None) -> str:
    """The lines of a page's main part, joined by line breaks; empty if it has none."""
    if not page:
        return ""
    tree, lines = parse(page)
    lines = _skip_furniture(tree, lines)
    wraps = _wrappers(tree, lines)
    for node, line in lines:
        points = _points(tree, node, line)
        # A paragraph's container gets all its points, the next ones half, a third, ...
        node = tree[node].parent if tree[node].tag in PARAGRAPHS or tree[node].tag == "li" else node
        while wraps[node]:  # it stands for its paragraph
            node = tree[node].parent
        for share in (1, 2, 3, 4, 5):
            if node < 0:
                break
            tree[node].points += points / share
            node = tree[node].parent
    for i in range(len(tree) - 1, 0, -1):  # children follow their parents
        up = tree[tree[i].parent]
        if not tree[i].skipped:
            up.chars += tree[i].chars
            up.linked += tree[i].linked

    def density(i: int) -> float:
        return tree[i].linked / max(1, tree[i].chars)

    scores = [e.points * (1 - density(i)) if not e.skipped else 0.0 for i, e in enumerate(tree)]
    best = max(range(len(tree)), key=scores.__getitem__)
    up = best
    while up > 0:  # parts of one article belong together
        if tree[up].tag in ARTICLES:
            best = up
        up = tree[up].parent
    kept = {best}
    if best:
        for i in tree[tree[best].parent].children:
            reads = density(i) < 0.3 and tree[i].chars
            if reads and not tree[i].skipped and (tree[i].tag in PARAGRAPHS or scores[i] >= 0.2 * scores[best]):
                kept.add(i)
    inside = [False] * len(tree)
    for i, e in enumerate(tree):
        inside[i] = i in kept or (e.parent >= 0 and inside[e.parent])
    return "\n".join(line for node, line in lines if inside[node])


def extract_text(pages: DataFrame, columns: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``columns`` of every page with its main ``text`` and ``n_chars``, its code points.

    ``html`` is parsed whole.  Character references are decoded, white space
    inside a block becomes one space, and blocks are joined in page order by one
    line break.  A null or empty page, and one without text, gives an empty
    text.  Repeated rows and nulls in other columns come back as they are.
    """
    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in columns)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            columns_out = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*columns_out, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*columns, "text", "n_chars"]
            )

    return pages.select(*columns, "html").mapInArrow(extract, f"{kinds}, text string, n_chars long")
