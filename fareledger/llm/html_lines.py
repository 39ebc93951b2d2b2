"""Extract the visible lines of an HTML page and classify each by its markup.

Real pages have unclosed and twice-closed elements, so the tag stack tolerates malformed HTML.
"""

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

# Line roles: boilerplate, no signal from the markup, and article prose.
FURNITURE, UNMARKED, PROSE = range(3)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | set(
    "p li dd dt blockquote pre td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body br center details dialog div dl fieldset figure footer form header
    hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav noscript object select svg
    template video""".split()
)
# A start tag in one of these groups implicitly closes an open block of the same group.
_SIBLING_TAGS = {
    tag: group
    for group in (["li"], ["dd", "dt"], ["td", "th"], ["tr"])
    for tag in group
}

# Words in a class, id or role that indicate site boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Names containing these words describe the layout or topic, e.g. `has-sidebar` or `tag-social`.
_MODIFIER_WORDS = frozenset("has with no category tag".split())
# Names that usually mark the article container; a weaker signal than `main` and `article` tags.
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Trust an article zone only if it exceeds this fraction of the non-boilerplate text.
_MIN_ARTICLE_SHARE = 0.2
_OUTSIDE, _NAMED, _MAIN, _ARTICLE = range(4)
# Above this limit, an element keeps only its outermost marks and the innermost one.
_MAX_BOILERPLATE_MARKS = 8

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    `marks` holds the sequential ids of likely boilerplate elements among it and its ancestors.
    """

    tag: str = ""
    block: str = ""
    zone: int = _OUTSIDE
    marks: tuple[int, ...] = ()
    is_link: bool = False


@dataclass
class _Line:
    text: str
    element: _Element
    only_links: bool


def _tokenize_names(names: str) -> set[str]:
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names.split()
    )
    return {
        word
        for words in word_sets
        if words.isdisjoint(_MODIFIER_WORDS)
        for word in words
    }


def _open_element(
    parent: _Element, tag: str, raw_attrs: str, element_id: int
) -> _Element:
    zone = parent.zone
    boilerplate_signals = {tag} & _BOILERPLATE_TAGS
    if _RELEVANT_ATTRIBUTE.search(raw_attrs) and tag not in ("html", "body", "main"):
        get_attr = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }.get
        # Ignore heading ids, which just repeat the heading text.
        id_attr = "" if tag in _HEADINGS else get_attr("id", "")
        words = _tokenize_names(
            f"{get_attr('class', '')} {get_attr('role', '')} {id_attr}"
        )
        boilerplate_signals |= words & _BOILERPLATE_WORDS
        if get_attr("hidden") is not None or _HIDDEN_STYLE.search(
            get_attr("style", "")
        ):
            boilerplate_signals.add("hidden")
        if get_attr("role") == "main" or get_attr("itemprop") == "articleBody":
            zone = max(zone, _MAIN)
        elif tag in ("div", "section", "td") and words & _CONTENT_WORDS:
            zone = max(zone, _NAMED)
    if tag in ("main", "article"):
        zone = max(zone, _MAIN if tag == "main" else _ARTICLE)
    if zone != _OUTSIDE:
        # A header inside the article contains its title, so it is not boilerplate.
        boilerplate_signals.discard("header")
    marks = (
        (*parent.marks[: _MAX_BOILERPLATE_MARKS - 1], element_id)
        if boilerplate_signals
        else parent.marks
    )
    block = tag if tag in _BLOCK_TAGS else parent.block
    return _Element(
        tag, block, zone, () if tag == "main" else marks, parent.is_link or tag == "a"
    )


class _LineCollector:
    """Collects lines from a page's tags and text nodes, fed in document order."""

    def __init__(self):
        self.lines: list[_Line] = []
        self._open, self._counts = [_Element()], Counter()
        self._serials = itertools.count()
        self._pieces: list[tuple[str, _Element]] = []

    def text(self, text: str) -> None:
        self._pieces.append((html.unescape(text), self._open[-1]))

    def end_line(self) -> None:
        if not self._pieces:
            return
        if visible_elements := [
            element for text, element in self._pieces if text.strip()
        ]:
            # Drop inline boilerplate, such as a button, from a line that has other text.
            min_depth = min([len(element.marks) for element in visible_elements])
            content_elements = [
                element
                for element in visible_elements
                if len(element.marks) == min_depth
            ]
            text = "".join(
                [
                    text
                    for text, element in self._pieces
                    if len(element.marks) <= min_depth
                ]
            )
            only_links = all(element.is_link for element in content_elements)
            self.lines.append(
                _Line(" ".join(text.split()), content_elements[0], only_links)
            )
        self._pieces = []

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self._open[-1].block == "p":
                self.end_tag("p")
            if self._open[-1].block in ("td", "th") and tag == "tr":
                self.end_tag(self._open[-1].block)
            if self._open[-1].block in _SIBLING_TAGS.get(tag, ()):
                self.end_tag(self._open[-1].block)
        if tag not in _VOID_TAGS and not (raw_attrs.endswith("/") and tag != "a"):
            self._open.append(
                _open_element(self._open[-1], tag, raw_attrs, next(self._serials))
            )
            self._counts[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._counts[tag]:
            closed_tag = self._open.pop().tag
            self._counts[closed_tag] -= 1
            if closed_tag == tag:
                break


def _find_content_wrappers(lines: list[_Line]) -> set[int]:
    """Return boilerplate marks to ignore because their element has an `h1` and most of the text."""
    title_marks = {
        mark
        for line in lines
        if line.element.block == "h1"
        for mark in line.element.marks
    }
    text_lengths = Counter()
    for line in lines if title_marks else []:
        text_lengths.update(dict.fromkeys((None, *line.element.marks), len(line.text)))
    return {mark for mark in title_marks if 2 * text_lengths[mark] > text_lengths[None]}


def _find_article_zone(lines: Iterable[_Line]) -> int:
    """Return the most specific zone containing more than `_MIN_ARTICLE_SHARE` of the text."""
    lengths = [0] * (_ARTICLE + 1)
    for line in lines:
        lengths[line.element.zone] += len(line.text)
    threshold = _MIN_ARTICLE_SHARE * sum(lengths)
    return max(
        (zone for zone in range(len(lengths)) if sum(lengths[zone:]) > threshold),
        default=_OUTSIDE,
    )


def _classify_line(line: _Line, article_zone: int) -> int:
    element = line.element
    if element.zone < article_zone and element.block != "h1":
        return FURNITURE
    if element.zone >= _MAIN and element.block in _PROSE_TAGS:
        return PROSE
    return FURNITURE if line.only_links and element.block not in _HEADINGS else UNMARKED


def extract_page_lines(source: str) -> list[tuple[str, int]]:
    """Return the text and role of each block in document order. A `br` also ends a block.

    Character references are decoded and whitespace is collapsed to single spaces. Scripts, styles,
    comments and the `title` element are excluded.
    """
    collector = _LineCollector()
    parts = _MARKUP.split(source)
    for text, slash, tag, raw_attrs in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            collector.text(text)
        if slash:
            collector.end_tag(tag.lower())
        elif tag:
            collector.start_tag(tag.lower(), raw_attrs)
    collector.text(parts[-1])
    collector.end_line()
    is_content = _find_content_wrappers(collector.lines).issuperset
    zone = _find_article_zone(
        line for line in collector.lines if is_content(line.element.marks)
    )
    return [
        (
            line.text,
            _classify_line(line, zone) if is_content(line.element.marks) else FURNITURE,
        )
        for line in collector.lines
    ]
