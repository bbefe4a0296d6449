"""Parse HTML into a flat token sequence of block element starts, block element ends and text blocks.

A token's key includes its ancestor path, so the same tag or text in a different context gets a different key. Malformed
markup is repaired during parsing, so every start token has a matching end token.
"""

import html
import re
from collections import Counter
from collections.abc import Container
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Token kinds. REGION starts an element that could contain the whole article.
TEXT, START, REGION, END = range(4)

# Elements whose content is never rendered as page text.
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|template|noscript|iframe|svg|select|button|audio|video|canvas|object"
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!---?>|!--.*?(?:--!?>|\Z)|({_SKIPPED_TAGS_PATTERN})(?![\w-]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header li main menu nav ol p pre section summary table td th tr ul".split()
)
_REGION_TAGS = {"article", "div", "main", "td"}
# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_AD_KEYWORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "advertising",
    "sponsor",
    "sponsored",
}
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sidebar social subscribe widget".split()
)
# Classes such as has-sidebar describe an element's context or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Tags that may wrap the article despite looking like boilerplate, and the prose ratio needed to reclassify them.
_WRAPPER_TAGS = {"article", "div", "form", "main", "section"}
_WRAPPED_PROSE = 4


class Outline(NamedTuple):
    """A page's tokens in columnar form.

    For text tokens, ``prose`` and ``links`` count the characters outside and inside links. Both are 0 for text marked
    as boilerplate, such as menus and ads.
    """

    keys: list[int]
    kinds: list[int]
    prose: list[int]
    links: list[int]


class _Element(NamedTuple):
    tag: str
    key: int
    is_furniture: bool
    in_article: bool


class Page:
    """A parsed page: its ``outline`` and its decoded, whitespace-normalised ``texts``, keyed by token index."""

    @classmethod
    def read(cls, source: bytes) -> "Page":
        """Parse a page, recovering articles that are nested inside apparent boilerplate.

        A form or an element with a misleading class is treated as a plain wrapper if it contains the only headline and
        most of the prose.
        """
        page = cls(source)
        if page.headlines or not page._around_headline:
            return page
        unwrapped = cls(source, page._around_headline)
        is_article = unwrapped.headlines and sum(
            unwrapped.outline.prose
        ) > _WRAPPED_PROSE * sum(page.outline.prose)
        return unwrapped if is_article or not page.texts else page

    def __init__(self, source: bytes, wrappers: Container[int] = ()):
        self._wrappers = wrappers
        self._around_headline = set()
        self._headline_depth = 0
        self.outline = Outline([], [], [], [])
        self.texts: dict[int, str] = {}
        self.headlines: set[int] = set()
        self._open = [_Element("", 0, False, False)]
        self._open_tags = Counter()
        self._runs = []
        self._linked = 0
        self._in_link = False
        self._muted_spans = 0
        self._add(0, REGION)
        parts = _MARKUP_PATTERN.split(source.decode("utf-8-sig", errors="replace"))
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._read_text(text)
            if tag:
                self._read_tag(tag.lower(), bool(closing_slash), attributes)
        self._read_text(parts[-1])
        self._end_block()
        while self._open:
            self._close()

    def _read_text(self, text: str) -> None:
        if not self._muted_spans:
            self._runs.append(html.unescape(text))
            self._linked += self._in_link * len(self._runs[-1].strip())

    def _read_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("span", "ins"):
            if is_end_tag:
                self._muted_spans = max(self._muted_spans - 1, 0)
            elif self._muted_spans or _is_hidden_or_ad(attributes):
                self._muted_spans += not attributes.endswith("/")
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if not is_end_tag:
                self._start(tag, attributes)
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent = self._open[-1]
        element = _create_child_element(parent, tag, attributes)
        if element.key in self._wrappers:
            element = element._replace(is_furniture=parent.is_furniture)
        if tag == "h1" and element.is_furniture:
            self._around_headline, self._headline_depth = set(), len(self._open)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._add(
            element.key,
            REGION if tag in _REGION_TAGS and not parent.in_article else START,
        )

    def _close(self) -> str:
        element, self._in_link, self._muted_spans = self._open.pop(), False, 0
        if len(self._open) < self._headline_depth:
            self._headline_depth = len(self._open)
            if element.is_furniture and element.tag in _WRAPPER_TAGS:
                self._around_headline.add(element.key)
        self._open_tags[element.tag] -= 1
        self._add(~element.key, END)
        return element.tag

    def _end_block(self) -> None:
        if not self._runs:
            return
        if text := " ".join("".join(self._runs).split()):
            element = self._open[-1]
            token_idx = len(self.outline.keys)
            link_chars = min(self._linked, len(text))
            if element.is_furniture:
                self._add(_hash_token_key(element, text), TEXT)
            else:
                self._add(
                    _hash_token_key(element, text),
                    TEXT,
                    len(text) - link_chars,
                    link_chars,
                )
                self.texts[token_idx] = text
                if element.tag == "h1":
                    self.headlines.add(token_idx)
        self._runs, self._linked = [], 0

    def _add(
        self, key: int, kind: int, prose_chars: int = 0, link_chars: int = 0
    ) -> None:
        outline = self.outline
        outline.keys.append(key)
        outline.kinds.append(kind)
        outline.prose.append(prose_chars)
        outline.links.append(link_chars)


@lru_cache(maxsize=4096)
def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    """Create a child of ``parent``, keyed by its tag and first class or id, with digits such as post IDs removed."""
    # Ignore heading ids: they usually repeat the heading text and do not indicate its role.
    names, words, is_hidden = _parse_attributes(
        attributes,
        ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role"),
    )
    is_site_header = not parent.in_article and (
        tag == "header" or words - {"site", "page"} == {"header"}
    )
    is_boilerplate = (
        is_hidden
        or is_site_header
        or tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    role = re.sub(r"\d+", "", "".join(names.split()[:1]))
    is_boilerplate |= parent.is_furniture and tag != "main"
    return _Element(
        tag,
        _hash_token_key(parent, f"\n{tag} {role}"),
        is_boilerplate,
        parent.in_article or tag == "article",
    )


@lru_cache(maxsize=4096)
def _is_hidden_or_ad(attributes: str) -> bool:
    """Return whether an inline element is hidden or an ad.

    Other boilerplate keywords do not apply within a block: a span with class ``comment`` may be highlighted code.
    """
    _, words, is_hidden = _parse_attributes(attributes, ("class",))
    return is_hidden or not words.isdisjoint(_AD_KEYWORDS)


def _parse_attributes(
    attributes: str, name_attrs: tuple[str, ...]
) -> tuple[str, set[str], bool]:
    """Return the normalised values of ``name_attrs``, the words they contain, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _MODIFIER_CLASS_PATTERN.sub(
        "",
        _CAMEL_CASE_BOUNDARY_PATTERN.sub(
            "-", " ".join(values.get(name, "") for name in name_attrs)
        ).lower(),
    )
    is_hidden = (
        "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower()) is not None
    )
    return names, set(re.findall("[a-z]+", names)), is_hidden


def _hash_token_key(parent: _Element, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent.key) >> 1
