"""Convert HTML to one line of text per block, dropping elements whose tags or attributes mark them as boilerplate."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

from gradeledger.llm.batches import pickle_module_by_value

pickle_module_by_value(__name__)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTES_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PARTS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
_QUOTED_PATTERN = re.compile(r"\"[^\"]*\"|'[^']*'")
_HIDDEN_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\W+true", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits, and no valid code point is that large.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

# HTML tags grouped by their role in the page layout.
_CONTAINER_TAGS = frozenset("body main article section div td center".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "h1 h2 h3 h4 h5 h6 p br hr pre blockquote address ul ol li dl dt dd table caption tr th figure figcaption "
    "details summary nav menu header footer aside form dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select label noscript template iframe object svg".split()
)
# Tokens in class names, ids and roles that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer foot "
    "contentinfo copyright sidebar side aside complementary widget related recommended share sharing social "
    "notice alert cookie cookies consent popup modal dialog newsletter subscribe signup login search "
    "ad ads advert adverts advertisement banner promo sponsor sponsored comment comments commentlist reply replies".split()
)
# Boilerplate markers that sites also use on full-page wrappers, e.g. `<form id="page">` or `class="sidebar-left"`.
_WRAPPER_MARKERS = frozenset("form sidebar side widget ads".split())
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?:?|leave a (comment|reply)"
    r"|(\d+|one) (comments?|thoughts?|repl(y|ies)|responses?) (on|to) [\"“].*[\"”]",
    re.IGNORECASE,
)
_COMMENT_BYLINE_PATTERN = re.compile(r"(\S+ ){1,3}(says|wrote|replied):")


@dataclass(eq=False)
class Box:
    """A container element that groups blocks. An article counts as a single box, regardless of nested containers."""

    parent: "Box | None" = None
    in_main: bool = False
    in_article: bool = False
    in_discussion: bool = False
    n_lines: int = 0

    def wraps_one_line(self) -> bool:
        """Return whether this box wraps a single block and is not the page root, `<main>` or an article."""
        return (
            self.n_lines == 1
            and not self.in_article
            and bool(self.parent)
            and self.parent.in_main == self.in_main
        )


@dataclass
class Line:
    """The text of one block, with its link character count and containing box."""

    text: str
    linked: int
    is_headline: bool
    box: Box


@dataclass(eq=False)
class _Region:
    """The page root or a boilerplate element. Markers include inherited ones; content stats exclude nested regions."""

    element_number: int
    marks: set[str]
    parent: "_Region | None" = None
    unlinked_chars: int = 0
    has_headline: bool = False
    has_layout: bool = False


def _get_boilerplate_markers(tag: str, attributes: str) -> set[str]:
    """Return the boilerplate markers found in an element's tag and attributes."""
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body", "main"):
        names = _NAME_PARTS_PATTERN.findall(
            " ".join(_NAME_ATTRIBUTES_PATTERN.findall(attributes))
        )
        markers |= _BOILERPLATE_NAMES.intersection(map(str.lower, names))
        if (
            _HIDDEN_PATTERN.search(attributes)
            or "hidden"
            in _QUOTED_PATTERN.sub("", attributes).lower().replace("=", " ").split()
        ):
            markers.add("hidden")
    return markers


class _PageParser:
    """HTML parser that tracks open elements on a `(tag, region, box)` stack and tolerates missing end tags.

    Elements are numbered from 1. Boilerplate markers are ignored for the element numbers in `wrappers`.
    """

    def __init__(self, wrappers: set[int]) -> None:
        self._wrappers, self._n_elements = wrappers, 0
        self._lines: list[Line] = []
        self._page = _Region(0, set())
        self._regions = [self._page]
        self._stack = [("", self._page, Box())]
        self._open = defaultdict(int)
        self._parts: list[str] = []
        self._linked = 0
        self._headline_at: int | None = None
        self._story_ended = False

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
        if tag == "a" or (tag in ("li", "td") and self._stack[-1][0] == tag):
            self._close(tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        _, region, box = self._stack[-1]
        if tag in _CONTAINER_TAGS and not box.in_article:
            box = Box(
                box, box.in_main or tag == "main", tag == "article", box.in_discussion
            )
        region = self._region_of(
            tag, attributes, self._page if tag == "main" else region
        )
        if tag == "h1":
            headline_region = (
                region.parent if "header" in region.marks and box.in_article else region
            )
            headline_region.has_headline = True
        self._stack.append((tag, region, box))
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def text(self, raw: str) -> None:
        _, region, box = self._stack[-1]
        if not self._open["a"]:
            region.unlinked_chars += len(raw.strip())
        if not region.marks or (
            region.marks == {"header"} and box.in_article and self._open["h1"]
        ):
            self._parts.append(html.unescape(raw))
            if self._open["a"]:
                self._linked += len(" ".join(self._parts[-1].split()))

    def finish(self) -> list[Line]:
        self._end_line()
        while len(self._stack) > 1:
            self._close(self._stack[-1][0])
        for line in self._lines:
            while line.box.wraps_one_line():
                line.box = line.box.parent
        return self._lines

    def mistaken_wrappers(self) -> set[int]:
        """Return the element numbers of page wrappers misclassified as boilerplate.

        These enclose the page's only headline, its longest text and its layout elements.
        """
        region = max(self._regions, key=lambda candidate: candidate.unlinked_chars)
        wrappers = set()
        if (
            region.has_headline
            and region.has_layout
            and region.marks <= _WRAPPER_MARKERS
            and not self._page.has_headline
        ):
            while region.parent:
                wrappers.add(region.element_number)
                region = region.parent
        return wrappers

    def _region_of(self, tag: str, attributes: str, parent: _Region) -> _Region:
        self._n_elements += 1
        markers = _get_boilerplate_markers(tag, attributes)
        if tag == "article" or (markers and tag in _BLOCK_TAGS):
            parent.has_layout = True
        if not markers or self._n_elements in self._wrappers:
            return parent
        self._regions.append(_Region(self._n_elements, markers | parent.marks, parent))
        return self._regions[-1]

    def _opens_discussion(self, text: str, box: Box) -> bool:
        """Return whether a line after the headline starts a comment section.

        It must be the first line of its box and either a heading such as "3 comments" or a byline such as
        "Kim says:". Bylines inside the headline's box do not count, since they introduce quotations.
        """
        if box.n_lines or box.in_article or not self._page.has_headline:
            return False
        if self._story_ended and _COMMENT_BYLINE_PATTERN.fullmatch(text):
            return True
        return any(self._open[tag] for tag in _SUBHEADING_TAGS) and bool(
            _COMMENT_HEADING_PATTERN.fullmatch(text)
        )

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            closed_tag, _, box = self._stack.pop()
            self._open[closed_tag] -= 1
            if box is not self._stack[-1][2]:
                box.parent.n_lines += box.n_lines
                self._story_ended = self._story_ended or self._holds_story(box)

    def _holds_story(self, closed_box: Box) -> bool:
        """Return whether the box that just closed contains the latest headline and at least two lines after it."""
        return (
            self._headline_at is not None
            and 2 < len(self._lines) - self._headline_at <= closed_box.n_lines
        )

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            box = self._stack[-1][2]
            box.in_discussion = box.in_discussion or self._opens_discussion(text, box)
            if not box.in_discussion:
                box.n_lines += 1
                if self._open["h1"]:
                    self._headline_at, self._story_ended = len(self._lines), False
                self._lines.append(Line(text, self._linked, self._open["h1"] > 0, box))
        self._parts, self._linked = [], 0


def _read(page: str, wrappers: set[int]) -> _PageParser:
    parser = _PageParser(wrappers)
    leading_text, *parts = _MARKUP_PATTERN.split(
        _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", page)
    )
    parser.text(leading_text)
    for closing_slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser


def strip_markup(page: str) -> list[Line]:
    """Return a page's lines in order, with character references decoded and whitespace collapsed.

    If a full-page wrapper is misclassified as boilerplate, the page is parsed again with its markers ignored.
    """
    parser = _read(page, set())
    if wrappers := parser.mistaken_wrappers():
        parser = _read(page, wrappers)
    return parser.finish()
