"""The main text of web pages: flat text blocks, classified by a small decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.labelled_pages import PAGES

# Elements whose content is never page text. That of RAW ones holds no tags, only their end.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
SILENT = {"template", "svg", "math", "object", "select", "button", "audio", "video", "canvas"}
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?:(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^>]*>)|</?[!?][^>]*>",
    re.S | re.I,
)
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW}
# A slash at the end that belongs to a value without quotes, so that it closes nothing.
VALUE_SLASH = re.compile(r"=\s*[^\s\"'>]*/\Z")
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ASIDE = {"nav", "footer", "aside", "menu", "dialog"}
MAIN = {"article", "main"}
# Names in class, id or role that tell of something beside the article.
BESIDE = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disclaimer", "footer", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
COMMENTS = {"comment", "comments"}
# What follows one of these in a name is what the element has, lacks or is about, not what it is.
ABOUT = {"has", "no", "not", "with", "without", "tag", "category"}
# Last parts of a name that leave open what the element is: related-posts, share-buttons.
GENERAL = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "card", "cards", "column", "container", "content", "form", "group", "holder", "icons", "image", "inner", "item", "items", "label", "left", "link", "links", "list", "panel", "post", "posts", "right", "section", "signup", "slot", "stories", "text", "title", "top", "unit", "wrap", "wrapper"}
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


@dataclass
class Block:
    """A stretch of text between block elements."""

    text: str
    words: int
    linked: int  # words inside links
    place: int  # 1 inside an article, -1 inside something beside it, else 0
    marked: bool  # inside an element with the attribute data-main


def _kind(name: str) -> str:
    """The part of a class name, id or role that says what an element is."""
    parts = [x for x in re.split(r"[^a-z0-9]+", name.split("--")[0]) if x]
    parts = parts[: next((i for i, x in enumerate(parts) if x in ABOUT), len(parts))]
    while len(parts) > 1 and (parts[-1] in GENERAL or parts[-1].isdigit()):
        parts.pop()
    return parts[-1] if parts else ""


def _place(tag: str, attributes: str, outer: tuple[int, int]) -> tuple[int, int]:
    """Where an element's content stands: its place, and how many parts around it are named
    as beside the article but may be wrappers of it.

    An article inside such parts may be the page's own. What lies in comments, in hidden
    elements, in elements for other things or in a named part of an article stays beside.
    """
    place, wrappers = outer
    if outer == (-1, 0) or tag in ASIDE or tag == "header" and place < 1 or tag == "form" and place == 1:
        return -1, 0
    if attributes and tag not in ("html", "body"):
        values = {}
        for name, *value in ATTRIBUTE.findall(attributes):
            values.setdefault(name.lower(), "".join(value).lower())
        if "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style", "")):
            return -1, 0
        kinds = {_kind(x) for key in ("class", "id", "role") for x in values.get(key, "").split()} & BESIDE
        if kinds & COMMENTS or kinds and place == 1:
            return -1, 0
        if kinds and tag not in ("main", "form"):
            place, wrappers = -1, wrappers + 1
    if tag == "form":  # some sites wrap the whole page in one
        place, wrappers = -1, wrappers + 1
    return (1 if tag in MAIN else place), wrappers


def _settle(blocks: list[Block], wrappers: list[int]) -> None:
    """Decide on articles inside parts named as beside the article.

    They are the page's own if no article stands outside and they hold more words than what
    does; else they are teasers and the like. Those in the fewest such parts come first.
    """
    inside = [n for b, n in zip(blocks, wrappers) if b.place == 1]
    least = min(inside, default=0)
    if least:
        words = sum(b.words for b, n in zip(blocks, wrappers) if b.place == 1 and n == least)
        if words <= sum(b.words for b in blocks if b.place == 0):
            least = 0
    for b, n in zip(blocks, wrappers):
        if b.place == 1 and n != least:
            b.place = -1


def _markup(page: str) -> list[tuple[int, int, re.Match | None]]:
    """Start, end and match of each tag; a silent element with its content is one entry without match.

    An element that never ends hides no other elements, unless it is a raw one: there
    browsers, too, take the rest of the page for its content.
    """
    found: list[tuple[int, int, re.Match | None]] = []
    opened: dict[str, list[tuple[int, re.Match]]] = {tag: [] for tag in SILENT}
    endless, at = False, 0
    while m := MARKUP.search(page, at):
        at = m.end()
        tag = (m["tag"] or "").lower()
        attributes = m["attributes"] or ""
        empty = attributes.endswith("/") and not VALUE_SLASH.search(attributes)
        if tag in RAW and not m["close"] and not empty:
            end = None if tag == "noscript" and endless else RAW_END[tag].search(page, at)
            if end or tag != "noscript":
                at = end.end() if end else len(page)
            else:
                endless = True
            found.append((m.start(), at, None))
        elif tag in SILENT and m["close"]:
            while opened[tag]:
                i, start = opened[tag].pop()
                if i < len(found) and found[i][2] is start:  # else it lies in an element that has ended
                    found[i:] = [(start.start(), at, None)]
                    break
            else:
                found.append((m.start(), at, None))
        elif tag in SILENT and not (empty and tag in ("svg", "math")):
            opened[tag].append((len(found), m))
            found.append((m.start(), at, m))
        else:
            found.append((m.start(), at, m))
    return found


def text_blocks(page: str) -> list[Block]:
    """The page's blocks with text, in page order; broken markup is read as far as it goes."""
    blocks: list[Block] = []
    parts: list[str] = []
    wrappers: list[int] = []
    open_: list[tuple[str, tuple[int, int], bool]] = []
    links, linked = 0, 0
    label = False  # in a button or list of choices without end, which is taken to end at the next block

    def flush() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            _, (place, around), marked = open_[-1] if open_ else ("", (0, 0), False)
            wrappers.append(around)
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), place, marked))
        parts.clear()
        linked = 0

    def text(piece: str) -> None:
        nonlocal linked
        if piece and not label:
            parts.append(piece)
            if links:
                linked += len(piece.split())

    at = 0
    for start, end, m in _markup(page):
        text(page[at:start])
        at = end
        tag = (m["tag"] or "").lower() if m and m["attributes"] is not None else ""
        if tag in ("button", "select"):
            label = True
        if not tag or tag in RAW or tag in SILENT:
            continue
        if tag == "a":
            links = 0 if m["close"] else 1
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        label = label and tag in ("option", "optgroup")
        flush()
        links = 0
        if m["close"]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    del open_[i:]
                    break
        elif tag not in EMPTY:
            if open_ and (open_[-1][0] == "p" or open_[-1][0] == tag == "li"):
                open_.pop()  # these end where the next block begins
            _, outer, marked = open_[-1] if open_ else ("", (0, 0), False)
            open_.append((tag, _place(tag, m["attributes"], outer), marked or "data-main" in m["attributes"]))
    text(page[at:])
    flush()
    _settle(blocks, wrappers)
    return blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Place, then words and link density of each block, the one before and the one after."""
    own = [(float(b.words), b.linked / b.words) for b in blocks]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [(float(b.place), *around[i + 1], *around[i], *around[i + 2]) for i, b in enumerate(blocks)]


def grow_tree(rows: list[tuple[tuple[float, ...], bool]], depth: int = 5, least: int = 5) -> tuple | bool:
    """A decision tree of (feature, threshold, at most, above), by least Gini impurity.

    Each side of a split has at least `least` rows, so one odd block makes no rule.
    """
    yes = sum(label for _, label in rows)
    if depth == 0 or yes in (0, len(rows)):
        return 2 * yes > len(rows)
    best = None
    for f in range(len(rows[0][0])):
        values = sorted({x[f] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            sides = [[label for x, label in rows if (x[f] > low) == above] for above in (False, True)]
            if min(map(len, sides)) < least:
                continue
            impurity = sum(sum(s) * (len(s) - sum(s)) / len(s) for s in sides)
            if best is None or impurity < best[0]:
                best = impurity, f, (low + high) / 2
    if best is None or best[0] >= yes * (len(rows) - yes) / len(rows):
        return 2 * yes > len(rows)
    _, f, threshold = best
    return f, threshold, grow_tree([r for r in rows if r[0][f] <= threshold], depth - 1, least), grow_tree([r for r in rows if r[0][f] > threshold], depth - 1, least)


def is_main(tree: tuple | bool, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        tree = tree[3] if features[tree[0]] > tree[1] else tree[2]
    return tree


def train_block_classifier(pages: list[str] = PAGES) -> tuple | bool:
    """Learn which blocks are main text from pages that mark them with data-main."""
    rows = []
    for page in pages:
        blocks = text_blocks(page)
        rows += [(x, b.marked) for x, b in zip(block_features(blocks), blocks)]
    return grow_tree(rows)


def extract_main_text(pages: DataFrame, tree: tuple | bool | None = None) -> DataFrame:
    """The input without html, and `text`: the main text of each page.

    White space in a block becomes one space and blocks are joined by one space. A null or
    empty page, or one without main text, gives an empty text. A text column of the input
    is replaced; repeated rows are treated alike. `tree` is a trained classifier, by default
    that of the labelled pages here.
    """
    tree = train_block_classifier() if tree is None else tree
    pages = pages.drop("text")
    rest = [f for f in pages.schema.fields if f.name != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html"):
                blocks = text_blocks(page.as_py() or "")
                texts.append(" ".join(b.text for b, x in zip(blocks, block_features(blocks)) if is_main(tree, x)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(texts, pa.string())], names=[*(f.name for f in rest), "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return pages.select(*(F.col(f.name) for f in rest), F.col("html").cast("string")).mapInArrow(extract, f"{schema}, text string")
