"""Split HTML into lines of text, each annotated with metadata from the markup.

Parsing takes linear time and accepts any input. Unclosed elements are allowed, and an unterminated
comment, script or tag extends to the end of the page, as it does in a browser.
"""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
            ((?:[^<]++|<(?!/\1[\s>]))*+)(?:</[^>]*+>?)?
      | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | !(?=--).*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}+;?")

# Void tags have no content, block tags end a line, and boilerplate tags contain no article text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol
    option p pre section summary table td th tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
# Layout containers with no semantic meaning.
_CONTAINER_TAGS = ("div", "td")
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright disqus
    footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply share sidebar signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)
# Classes with these prefixes describe a layout or a topic, not the element itself.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class Region(IntEnum):
    """The semantic region containing a line, ordered from least to most specific."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class Line(NamedTuple):
    """The text of one block, with HTML entities decoded and whitespace collapsed.

    `shared_boxes` counts the containers enclosing both this line and the previous one. `box_style`
    hashes the tags, classes, ids and roles of the line's containers, from outermost to innermost.
    """

    text: str
    region: Region = Region.UNMARKED
    is_furniture: bool = False
    is_headline: bool = False
    shared_boxes: int = 0
    box_style: int = 0


class ParsedPage(NamedTuple):
    """A page's title, plus its lines and links in document order."""

    title: str
    lines: list[Line]
    links: list[str]


class _Scope(NamedTuple):
    """State inside an open element. `suspect` means boilerplate unless it wraps the article."""

    region: Region = Region.UNMARKED
    furniture: bool = False
    suspect: bool = False
    headline: bool = False
    link: bool = False


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): a or b or c
        for name, a, b, c in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


@lru_cache(4096)
def _enter_scope(outer: _Scope, name: str, labels: str, hidden: bool) -> _Scope:
    """Return the scope inside an element. `labels` contains its classes, id and role."""
    own_labels = [
        label for label in labels.split() if not label.startswith(_MODIFIER_PREFIXES)
    ]
    words = {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(own_labels))
    }
    region = {"main": Region.MAIN, "article": Region.ARTICLE}.get(name, Region.UNMARKED)
    is_header = name == "header" or (
        "header" in words and not words & {"article", "entry", "post"}
    )
    flagged = name not in ("html", "body", "main") and not words.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    # The HTML standard uses nested articles to represent comments on the outer article.
    is_nested_article = region == outer.region == Region.ARTICLE
    return _Scope(
        region=max(outer.region, region),
        furniture=outer.furniture
        or hidden
        or name in _BOILERPLATE_TAGS
        or (
            is_header
            and name not in ("html", "body")
            and outer.region == Region.UNMARKED
        ),
        suspect=outer.suspect or flagged or is_nested_article or name == "form",
        headline=outer.headline or name == "h1",
        link=outer.link or name == "a",
    )


class _Scanner:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.links: list[str] = []
        self.pending: list[tuple[str, _Scope]] = []
        self.scopes = [_Scope()]
        self._names = [""]
        self._open: Counter[str] = Counter()
        self._article_begun = False
        self._box_styles = [0]
        self._shared_boxes = 0

    def end_line(self) -> None:
        pending, self.pending = self.pending, []
        if pending and (
            text := " ".join("".join([part for part, _ in pending]).split())
        ):
            scope = next(scope for part, scope in pending if not part.isspace())
            is_boilerplate = scope.furniture or scope.suspect
            if not (is_boilerplate or scope.region == Region.ARTICLE or scope.headline):
                unlinked = "".join(
                    [part for part, part_scope in pending if not part_scope.link]
                )
                has_link = any(part_scope.link for _, part_scope in pending)
                is_boilerplate = has_link and not any(map(str.isalnum, unlinked))
            layout = self._shared_boxes, self._box_styles[-1]
            self.lines.append(
                Line(text, scope.region, is_boilerplate, scope.headline, *layout)
            )
            self._shared_boxes = len(self._box_styles) - 1
            self._article_begun |= scope.region == Region.ARTICLE and not is_boilerplate

    def open(self, name: str, raw_attrs: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            if name != "br" and self._open["p"]:
                self.close("p")
            if name == self._names[-1] and name in (
                "li",
                "dd",
                "dt",
                "td",
                "th",
                "option",
            ):
                self.close(name)
        if (
            name in _VOID_TAGS
            or raw_attrs.endswith((" /", '"/', "'/"))
            or raw_attrs == "/"
        ):
            return
        if name in ("main", "h1") and not self._article_begun:
            self._clear_suspects()
        labels, hidden = "", False
        if raw_attrs:
            attributes = _parse_attributes(raw_attrs)
            if name == "a" and "href" in attributes:
                self.links.append(_decode_entities(attributes["href"]).strip())
            # Ignore labels mid-line or inside code, where they do not describe the whole line.
            if not (self.pending or self._open["pre"] or self._open["code"]):
                labels = " ".join(
                    [attributes.get(key, "") for key in ("class", "id", "role")]
                )
            style = attributes.get("style", "").replace(" ", "")
            hidden = "hidden" in attributes or "display:none" in style
        scope = _enter_scope(self.scopes[-1], name, labels, hidden)
        self._cross(self.scopes[-1], scope)
        self.scopes.append(scope)
        self._names.append(name)
        self._open[name] += 1
        if name in _CONTAINER_TAGS:
            self._box_styles.append(
                crc32(f"<{name} {labels!a}".encode(), self._box_styles[-1])
            )

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
        if self._open[name]:
            inner_scope, closed_tag = self.scopes[-1], None
            while closed_tag != name:
                closed_tag = self._names.pop()
                self.scopes.pop()
                self._open[closed_tag] -= 1
                if closed_tag in _CONTAINER_TAGS:
                    self._box_styles.pop()
                    self._shared_boxes = min(
                        self._shared_boxes, len(self._box_styles) - 1
                    )
            self._cross(inner_scope, self.scopes[-1])

    def _cross(self, old_scope: _Scope, new_scope: _Scope) -> None:
        if (
            old_scope.furniture != new_scope.furniture
            or old_scope.suspect != new_scope.suspect
        ):
            self.end_line()

    def _clear_suspects(self) -> None:
        depth = len(self.scopes) - 1
        while self.scopes[depth].suspect:
            self.scopes[depth] = self.scopes[depth]._replace(suspect=False)
            depth -= 1


def parse_html(html: str) -> ParsedPage:
    """Extract a page's title, lines and link targets, skipping scripts, styles and comments."""
    scanner, title = _Scanner(), None
    tokens = iter([None] * _MARKUP.groups + _MARKUP.split(html.removeprefix("\ufeff")))
    for raw_name, raw_text, tag, raw_attrs, text in zip(
        *[tokens] * (_MARKUP.groups + 1)
    ):
        if tag and tag[0] == "/":
            scanner.close(tag[1:].lower())
        elif tag:
            scanner.open(tag.lower(), raw_attrs)
        elif title is None and raw_name and raw_name.lower() == "title":
            title = " ".join(_decode_entities(raw_text).split())
        if text and (scanner.pending or not text.isspace()):
            scanner.pending.append((_decode_entities(text), scanner.scopes[-1]))
    scanner.end_line()
    return ParsedPage(title or "", scanner.lines, scanner.links)
