"""Extract the main text of web pages using line-block text density.

Stripping the markup removes boilerplate and leaves one line per text block, with blank lines wherever a layout
container opens or closes. Summed over a sliding window, line lengths rise sharply where an article starts and
drop to zero where it ends. Lines are derived from the markup rather than from line breaks in the source, so
minified pages work equally well. The window slides over the whole page; elements marked as the article or main
content only adjust the boundaries of the detected span.
"""

import html
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.batches import map_texts

# Tags by role: void elements, raw text (code or data), boilerplate, line breaks, and layout containers.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set("iframe noscript script style textarea title".split())
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
LINE_BREAK_TAGS = set(
    "blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre summary table tr ul".split()
)
LAYOUT_TAGS = set(
    "address article aside body center details div figure footer form header main nav section td th".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_KEYWORDS = set("article content entry main post story".split())
# Classes with these prefixes describe the element's context rather than its role, e.g. "has-sidebar".
MODIFIER_PREFIXES = set("category has is no tag with without".split())

_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_CHAR_REF = re.compile(
    r"&#0*(\d{1,8})\d*"
)  # Python refuses to parse integers with thousands of digits


@dataclass(frozen=True)
class LineBlockConfig:
    """Density thresholds. A window of ``window`` lines is dense if it reaches ``surge_share`` of the page maximum.

    A window with at least ``prose_length`` characters (a sentence or two) is always dense. An empty window ends a region.
    A line with more than ``max_link_share`` of its text in links does not count toward a window.
    """

    window: int = 3
    surge_share: float = 0.4
    max_link_share: float = 0.5
    prose_length: int = 120


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add ``text``, the main content of ``html`` with one line per block, and ``n_chars``, its code point count.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty HTML, or a page
    with only boilerplate, yields an empty string. Malformed markup is parsed on a best-effort basis in linear
    time. Rows are processed independently, and existing ``text`` and ``n_chars`` columns are overwritten.
    """
    text = map_texts(partial(_extract_text_batch, blocks), "html", "string")
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _extract_text_batch(blocks: LineBlockConfig, pages: list[bytes]) -> pa.Array:
    return pa.array(
        [extract_page_text(page.decode(errors="replace"), blocks) for page in pages],
        pa.string(),
    )


def extract_page_text(page: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    lines = _strip_markup(page)
    if span := _find_content_span(lines, blocks):
        content_lines = _trim_to_article(_expand_span(lines, span), blocks)
    else:  # The page has only links, so fall back to the markup to identify an article.
        content_lines = [line for line in lines if line.place.article]
    return "\n".join(line.text for line in content_lines)


def _find_content_span(lines: "list[_Line]", blocks: LineBlockConfig) -> range:
    """Return the indices of ``lines`` selected by ``find_dense_region`` after inserting the layout's blank lines."""
    padded_indices, lengths = [], []
    for previous, line in zip([*lines[:1], *lines], lines):
        lengths += [0] * _count_blank_lines_between(
            previous.place, line.place, blocks.window
        ) + [line.length(blocks)]
        padded_indices.append(len(lengths) - 1)
    span = find_dense_region(np.array(lengths), blocks)
    return range(
        bisect_left(padded_indices, span.start or 0),
        bisect_left(padded_indices, span.stop),
    )


def _expand_span(lines: "list[_Line]", span: range) -> "list[_Line]":
    """Extend the span over every article it overlaps, and back to the main content's headline if it has none."""
    articles = {lines[i].place.article for i in span} - {None}
    indices = [
        i for i, line in enumerate(lines) if i in span or line.place.article in articles
    ]
    start, stop = indices[0], indices[-1] + 1
    if not any(line.place.in_headline for line in lines[start:stop]):
        start = max(
            (
                i
                for i in range(start)
                if lines[i].place.in_headline and lines[i].place.main
            ),
            default=start,
        )
    return lines[start:stop]


def _trim_to_article(lines: "list[_Line]", blocks: LineBlockConfig) -> "list[_Line]":
    """Trim the lines to the article container, or else the main container, if it clearly holds the main content.

    The container must hold the longest block, most of the text, and a headline if there is one. Other containers
    of the same kind are kept if they reach ``surge_share`` of the densest window.
    """
    lengths = [line.length(blocks) for line in lines]
    headlines = {i for i, line in enumerate(lines) if line.place.in_headline}
    for containers in (
        [line.place.article for line in lines],
        [line.place.main for line in lines],
    ):
        candidate = containers[lengths.index(max(lengths))]
        selected = {
            i
            for i, container in enumerate(containers)
            if container and container is candidate
        }
        if len(selected) == len(lines):
            break
        if 2 * sum(lengths[i] for i in selected) > sum(lengths) and (
            selected & headlines or not headlines
        ):
            contained = [i for i, container in enumerate(containers) if container]
            relative_config = replace(blocks, prose_length=sum(lengths))
            selected.update(
                contained[i]
                for i in _find_content_span(
                    [lines[i] for i in contained], relative_config
                )
            )
            return _expand_span(lines, range(min(selected), max(selected) + 1))
    return lines


def find_dense_region(lengths: np.ndarray, blocks: LineBlockConfig) -> slice:
    """Return the slice of lines that spans all dense windows, extended to the nearest empty window on each side."""
    if not lengths.any():
        return slice(0)
    # sums[i] covers the window that ends just before line i, so the first and last windows are empty.
    sums = np.convolve(np.pad(lengths, 1), np.ones(blocks.window, int))
    threshold = max(min(blocks.surge_share * sums.max(), blocks.prose_length), 1)
    dense = np.flatnonzero(sums >= threshold)
    empty = np.flatnonzero(sums == 0)
    return slice(
        empty[empty < dense[0]][-1], empty[empty > dense[-1]][0] - blocks.window
    )


@dataclass(eq=False)
class _Box:
    """A layout container. ``suspect`` means it looks like boilerplate, though it may just wrap the whole page."""

    parent: "_Box | None"
    depth: int = 0
    suspect: bool = False
    has_landmark: bool = False
    characters: int = 0
    dropped: bool = False


@dataclass(frozen=True)
class _ElementContext:
    """An open element and the state that its text inherits from it and its ancestors."""

    name: str
    box: _Box
    article: _Box | None = None
    main: _Box | None = None
    in_headline: bool = False
    in_paragraph: bool = False
    in_link: bool = False
    in_comments: bool = False
    dropped: bool = False


@dataclass(frozen=True)
class _Line:
    text: str
    linked: int
    place: _ElementContext

    def length(self, blocks: LineBlockConfig) -> int:
        return (
            len(self.text)
            if self.linked <= blocks.max_link_share * len(self.text)
            else 0
        )


class _LineCollector:
    """Tracks a page's stack of open elements and collects its visible text into lines."""

    def __init__(self) -> None:
        self._lines: list[_Line] = []
        self._boxes = [_Box(None)]
        self._open = [_ElementContext("", self._boxes[0])]
        self._open_names: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].dropped:
            self._pieces.append(
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._linked += self._open[-1].in_link and len(self._pieces[-1].strip())

    def start(self, name: str, attributes: str) -> None:
        if name in LINE_BREAK_TAGS or name in LAYOUT_TAGS:
            self._end_line()
            if name != "br":
                self.end("p")
            if (
                name in ("dd", "dt", "li", "td", "th", "tr")
                and name == self._open[-1].name
            ):
                self.end(name)
        if name not in VOID_TAGS and not (
            attributes.endswith("/") and name not in LAYOUT_TAGS and name != "a"
        ):
            self._open.append(_open_element(self._open[-1], name, attributes))
            self._open_names[name] += 1
            if name in LAYOUT_TAGS:
                self._boxes.append(self._open[-1].box)

    def end(self, name: str) -> None:
        """Close the innermost element with this tag name, along with any unclosed descendants."""
        if not self._open_names[name]:
            return
        if name in LINE_BREAK_TAGS or name in LAYOUT_TAGS:
            self._end_line()
        while (closed := self._open.pop().name) != name:
            self._open_names[closed] -= 1
        self._open_names[name] -= 1

    def finish(self) -> list[_Line]:
        """Return the lines outside suspected boilerplate. A box with a landmark and at least half the text is exempt."""
        self._end_line()
        root, *boxes = self._boxes
        for box in reversed(boxes):
            box.parent.characters += box.characters
            box.parent.has_landmark |= box.has_landmark
        for box in boxes:
            wraps_page = box.has_landmark and 2 * box.characters >= root.characters
            box.dropped = box.parent.dropped or (box.suspect and not wraps_page)
        return [line for line in self._lines if not line.place.box.dropped]

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._lines.append(_Line(text, self._linked, self._open[-1]))
            self._open[-1].box.characters += max(len(text) - self._linked, 0)
        self._pieces, self._linked = [], 0


def _strip_markup(page: str) -> list[_Line]:
    collector, position = _LineCollector(), 0
    while tag := _TAG.search(page, position):
        collector.text(page[position : tag.start()])
        position, name = tag.end(), (tag[2] or "").lower()
        if tag[1]:
            collector.end(name)
        elif name in RAW_TEXT_TAGS and not tag[3].endswith("/"):
            closing_tag = re.compile(rf"</{name}\b", re.IGNORECASE).search(
                page, position
            )
            position = closing_tag.start() if closing_tag else len(page)
        elif name:
            collector.start(name, tag[3])
    collector.text(page[position:])
    return collector.finish()


def _open_element(
    parent: _ElementContext, name: str, raw_attributes: str
) -> _ElementContext:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(raw_attributes)
    }
    keywords = (
        _attribute_keywords(attributes)
        if attributes and name not in ("html", "body")
        else set()
    )
    likely_boilerplate = name == "form" or bool(keywords & BOILERPLATE_KEYWORDS)
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
    # Keep an article's own header, since it contains the headline.
    in_article = (
        parent.article or parent.main or keywords & {"article", "entry", "post"}
    )
    is_page_header = bool({name, *keywords} & {"header", "masthead"}) and not in_article
    context = _ElementContext(
        name,
        parent.box,
        parent.article,
        parent.main,
        in_headline=parent.in_headline or name == "h1",
        in_paragraph=parent.in_paragraph or name in LINE_BREAK_TAGS,
        in_link=parent.in_link or (name == "a" and "href" in attributes),
        in_comments=parent.in_comments
        or bool(keywords & {"comment", "comments", "related"}),
        dropped=parent.dropped
        or is_hidden
        or is_page_header
        or name in BOILERPLATE_TAGS
        or (likely_boilerplate and name not in LAYOUT_TAGS),
    )
    if name in LAYOUT_TAGS:
        box = _Box(parent.box, parent.box.depth + 1, suspect=likely_boilerplate)
        is_article = name == "article" or attributes.get("itemprop") == "articleBody"
        article = parent.article or (box if is_article else None)
        main = parent.main or (
            box if name == "main" or keywords & ARTICLE_KEYWORDS else None
        )
        context = replace(
            context, box=box, article=article, main=main, in_paragraph=False
        )
    context.box.has_landmark |= name in ("h1", "main") or (
        name == "article" and not context.in_comments
    )
    return context


def _attribute_keywords(attributes: dict[str, str]) -> set[str]:
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    tokenized_labels = (
        [token.lower() for token in _NAME_PART.findall(label)] for label in labels
    )
    return {
        token
        for tokens in tokenized_labels
        if tokens and tokens[0] not in MODIFIER_PREFIXES
        for token in tokens
    }


def _count_blank_lines_between(
    previous: _ElementContext, current: _ElementContext, max_blanks: int
) -> int:
    """Count two blank lines per box exited or entered, or one if the box acts as a paragraph.

    No blank lines are inserted within an article or between sections of the same main container.
    """
    if previous.article:
        return 0 if previous.article is current.article else max_blanks
    if previous.main and previous.main is current.main and not current.article:
        return 0
    blanks, boxes = 0, [previous.box, current.box]
    while boxes[0] is not boxes[1] and blanks < max_blanks:
        deeper = int(boxes[1].depth > boxes[0].depth)
        context = (previous, current)[deeper]
        blanks += 1 if boxes[deeper] is context.box and not context.in_paragraph else 2
        boxes[deeper] = boxes[deeper].parent
    return min(blanks, max_blanks)
