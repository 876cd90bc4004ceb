"""Extract lines of text from an HTML page and classify them by their surrounding markup."""

import re
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_INLINE_TAGS = {
    *(
        "a",
        "abbr",
        "b",
        "bdi",
        "bdo",
        "big",
        "cite",
        "code",
        "data",
        "del",
        "dfn",
        "em",
        "font",
        "i",
        "img",
        "ins",
    ),
    *(
        "kbd",
        "mark",
        "q",
        "s",
        "samp",
        "small",
        "span",
        "strike",
        "strong",
        "sub",
        "sup",
        "time",
        "tt",
        "u",
        "var",
    ),
    "wbr",
}
_HIDDEN_TAGS = {
    "audio",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "style",
    "svg",
    "template",
    "title",
    "video",
}
_BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "label",
    "menu",
    "nav",
    "select",
    "textarea",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = {
    *_HEADING_TAGS,
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
}
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "banner",
        "breadcrumb",
        "breadcrumbs",
        "comment",
        "comments",
    ),
    *(
        "complementary",
        "consent",
        "contentinfo",
        "cookie",
        "cookies",
        "footer",
        "masthead",
        "menu",
        "nav",
        "navbar",
    ),
    *(
        "navigation",
        "newsletter",
        "notice",
        "popup",
        "promo",
        "related",
        "share",
        "sidebar",
        "sponsor",
        "sponsored",
    ),
}
# A name such as "has-sidebar" describes the layout, not the element.
_LAYOUT_KEYWORDS = {"has", "no", "with", "without"}


class ContentZone(IntEnum):
    """Markup-based classification of a line: boilerplate (``FURNITURE``), undecided, or main content (``ARTICLE``)."""

    FURNITURE = 0
    UNDECIDED = 1
    ARTICLE = 2


def extract_text_lines(html: str) -> list[tuple[str, ContentZone]]:
    """Return the visible text blocks and their zones in order, with HTML entities decoded and whitespace collapsed.

    Only prose inside an ``article`` element is classified as main content. If the page has text in an ``article`` or,
    failing that, in ``main``, everything outside that container is boilerplate.
    """
    parser = _LineParser()
    # HTMLParser treats a marked section as a syntax error, whereas browsers treat it as a comment.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    best_container = max(
        (context.container for _, context in parser.lines if not context.is_furniture),
        default=0,
    )

    def classify_zone(context: _ElementContext) -> ContentZone:
        if context.is_furniture or context.container < best_container:
            return ContentZone.FURNITURE
        return (
            ContentZone.ARTICLE
            if context.container == _IN_ARTICLE and context.is_prose
            else ContentZone.UNDECIDED
        )

    return [(text, classify_zone(context)) for text, context in parser.lines]


_IN_MAIN, _IN_ARTICLE = 1, 2


class _ElementContext(NamedTuple):
    """An open element and the properties that apply to its text."""

    tag: str = ""
    is_block: bool = True
    is_unseen: bool = False
    is_furniture: bool = False
    is_prose: bool = False
    container: int = 0


def _has_boilerplate_attributes(attributes: dict[str, str | None]) -> bool:
    names = (
        " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        .lower()
        .split()
    )
    word_sets = (set(re.split(r"[^a-z]+", name)) for name in names)
    return "header" in names or any(
        words & _BOILERPLATE_KEYWORDS and not words & _LAYOUT_KEYWORDS
        for words in word_sets
    )


def _build_child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    container = (
        _IN_ARTICLE
        if tag == "article"
        else _IN_MAIN if "main" in (tag, attributes.get("role")) else 0
    )
    # Exempt article headers, which hold the title, and heading attributes, since a heading's id derives from its text.
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
        tag == "header" and parent.container == _IN_ARTICLE
    )
    has_boilerplate_name = tag not in {
        "html",
        "body",
        "main",
        *_HEADING_TAGS,
    } and _has_boilerplate_attributes(attributes)
    is_hidden = tag in _HIDDEN_TAGS or "hidden" in attributes
    return _ElementContext(
        tag,
        is_block=not is_hidden and (tag not in _INLINE_TAGS or has_boilerplate_name),
        is_unseen=parent.is_unseen or is_hidden,
        is_furniture=is_boilerplate_tag
        or has_boilerplate_name
        or (parent.is_furniture and container != _IN_MAIN),
        is_prose=parent.is_prose or tag in _PROSE_TAGS,
        container=max(parent.container, container),
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, _ElementContext]] = []
        self._open = [_ElementContext()]
        self._open_counts: dict[str, int] = {}
        self._words: list[str] = []

    def handle_starttag(self, tag, attrs):
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and tag not in _VOID_TAGS
        )
        while is_block and (
            self._open[-1].tag == "p"
            or tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ())
        ):
            self._close_innermost()
        context = _build_child_context(self._open[-1], tag, dict(attrs))
        if context.is_block:
            self._end_line()
        # A plain inline element doesn't affect the context. Track it only if its end tag would close another element.
        should_track = (
            context.is_block or context.is_unseen or self._open_counts.get(tag)
        )
        if should_track and tag not in _VOID_TAGS:
            self._open.append(context)
            self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def handle_endtag(self, tag):
        if self._open_counts.get(tag):
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data):
        if not self._open[-1].is_unseen:
            self._words.append(data)

    def close(self):
        super().close()
        self._end_line()

    def _close_innermost(self) -> str:
        if self._open[-1].is_block:
            self._end_line()
        tag = self._open.pop().tag
        self._open_counts[tag] -= 1
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._words).split()):
            self.lines.append((text, self._open[-1]))
        self._words = []
