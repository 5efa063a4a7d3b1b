"""Parse HTML into leaf blocks of visible text, and extract features from each block's ancestors and text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import takewhile

# HTML element categories: inline, void (no content) and hidden (content is not rendered).
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rb rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# These tags always start a block. Uncategorised tags, such as custom elements, do so only outside running text.
_TEXT_BLOCK_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form head header hgroup hr html legend li main menu nav ol section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_CONTROL_TAGS = ("button", "label")
# Optional end tags: maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}
# Matches a comment, declaration or tag. Each may run to the end of the page, so matching never backtracks.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
# Inside a raw text element, only its own end tag counts as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_RAW_TEXT_TAGS = {
    tag: re.compile(rf"<(/?){tag}\b|\Z", re.IGNORECASE) for tag in _RAW_TEXT_ENDS
}
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{99,};?")
_STRUCTURAL_TAGS = frozenset("blockquote dl figure ol pre section table ul".split())

CONTENT_ROLE = "content"
# Page roles, either declared by a semantic tag or inferred from a keyword in a class, id or role attribute.
_TAG_ROLES = {
    "article": CONTENT_ROLE,
    "main": CONTENT_ROLE,
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
    "button": "form",
    "label": "form",
}
ROLE_WORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner promo promotion sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signup subscribe",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social trending widget",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination tags toolbar topnav",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "head header logo masthead top topbar",
    CONTENT_ROLE: "article body content entry main post story text",
}
_WORD_ROLES = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
# Words after one of these qualifiers do not indicate the element's role: "has-comments", "tag-legal", "margin-bottom".
_QUALIFIERS = frozenset(
    "align border category has margin no padding tag with without".split()
)
# An inline element with one of these roles starts its own block, unless it appears in running text.
_EMBEDDED_BOILERPLATE_ROLES = ("advert", "comments", "form", "notice", "sidebar")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_CLASS = re.compile(
    r"(?<![\w:-])(?:screen-reader-text|sr-only|visually-hidden)\b"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MIN_ARTICLE_CHARS = 150


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element.

    ``size`` is the number of text characters in its subtree, and ``has_title`` flags a ``main`` or ``h1`` descendant.
    """

    tag: str
    parent: Element | None = None
    role: str | None = None
    is_unseen: bool = False
    is_link: bool = False
    size: int = 0
    has_title: bool = False
    context: frozenset[str] = frozenset()
    nearest_role: str | None = None


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with its innermost enclosing block element."""

    text: str
    element: Element
    link_chars: int


def parse_leaf_blocks(html: str | None) -> list[Block]:
    """Return the leaf blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(
        _OVERSIZED_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html or ""
        ).removeprefix("\N{BYTE ORDER MARK}")
    )
    return parser.blocks


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the features of each block, derived from its ancestors, text and position in the page."""
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.element.parent] += max(len(block.text) - block.link_chars, 0)
    max_prose_chars = max(prose_chars.values(), default=0) or 1
    after_title = False
    features = []
    for block, in_prose in zip(
        blocks,
        _descendant_mask(blocks, max(prose_chars, key=prose_chars.get, default=None)),
    ):
        text, element = block.text, block.element
        after_title |= element.tag == "h1"
        features.append(
            [
                "bias",
                *element.context,
                f"tag:{element.tag}",
                f"nearest:{element.nearest_role}",
                f"nearest:{element.nearest_role}:{element.tag}",
                f"length:{min(len(text).bit_length(), 9)}",
                f"links:{min(4 * block.link_chars // len(text), 3)}",
                f"ends:{text[-1] in '.!?。'}",
                f"copyright:{'©' in text and len(text) < 200}",
                f"siblings:{4 * prose_chars[element.parent] // max_prose_chars}",
                f"siblings:{4 * prose_chars[element.parent] // max_prose_chars}:{element.nearest_role is None}",
                f"after_title:{after_title}",
                f"in_prose:{in_prose}:{element.nearest_role is None}",
            ]
        )
    return features


def _descendant_mask(blocks: list[Block], container: Element | None) -> list[bool]:
    """Return whether each block is inside ``container``. Results are cached, so no ancestor is traversed twice."""
    cache = {None: False, container: True}
    for block in blocks:
        element, path = block.element, []
        while element not in cache:
            path.append(element)
            element = element.parent
        cache |= dict.fromkeys(path, cache[element])
    return [cache[block.element] for block in blocks]


def _parse_attributes(attributes: str) -> tuple[bool, bool, str | None]:
    """Return whether the element is hidden, whether it is only an anchor target, and its inferred role."""
    if not attributes:
        return False, False, None
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    hidden_match = _HIDING_STYLE.search(
        values.get("style", "")
    ) or _HIDING_CLASS.search(values.get("class", ""))
    is_hidden = "hidden" in values or bool(hidden_match)
    is_anchor_target = "href" not in values and ("name" in values or "id" in values)
    return (
        is_hidden,
        is_anchor_target,
        _infer_role_from_names(
            " ".join(filter(None, map(values.get, _NAMING_ATTRIBUTES)))
        ),
    )


def _infer_role_from_names(names: str) -> str | None:
    roles = {
        _WORD_ROLES.get(word)
        for name in names.split()
        for word in takewhile(
            lambda word: word not in _QUALIFIERS,
            map(str.lower, _NAME_WORD.findall(name)),
        )
    }
    return next((role for role in ROLE_WORDS if role in roles), None)


class _BlockParser:
    """HTML parser that tracks a stack of open elements. An end tag also closes any unclosed descendants."""

    def __init__(self):
        root = Element("html")
        self.blocks: list[Block] = []
        self._elements = []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._has_text = False

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if pos < markup.start():
                self._add_text(html[pos : markup.start()])
            is_end_tag, tag, attributes = markup.groups("")
            tag, pos = tag.lower(), markup.end()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                # Self-closing syntax only applies in XHTML, so ignore it if a matching end tag comes next.
                if (
                    not attributes.endswith("/")
                    or _RAW_TEXT_TAGS[tag].search(html, pos)[1]
                ):
                    pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
            elif tag and not (tag in _HIDDEN_TAGS and attributes.endswith("/")):
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._finish()

    def _start(self, tag: str, attributes: str) -> None:
        is_hidden, is_anchor_target, inferred_role = _parse_attributes(attributes)
        in_text = self._has_text or self._open_blocks[-1].tag in _TEXT_BLOCK_TAGS
        skip_content = tag in _HIDDEN_TAGS or (in_text and tag in _CONTROL_TAGS)
        is_standalone = not in_text and (
            tag not in _INLINE_TAGS or inferred_role in _EMBEDDED_BOILERPLATE_ROLES
        )
        is_block = not skip_content and (tag in _BLOCK_TAGS or is_standalone)
        if is_block and not self._open[-1].is_unseen:
            self._end_block()
        while is_block and self._is_ended_by(tag):
            self._close(self._open_blocks[-1].tag)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        current = self._open[-1]
        role = _TAG_ROLES.get(tag)
        if role is None or tag == "article":
            role = inferred_role or role
        is_link = current.is_link or (tag == "a" and not is_anchor_target)
        element = Element(
            tag,
            self._open_blocks[-1],
            role,
            current.is_unseen or is_hidden or skip_content,
            is_link,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block or skip_content:
            self._open_blocks.append(element)
            self._elements.append(element)

    def _end(self, tag: str) -> None:
        """Handle an end tag. As in browsers, an unmatched ``</br>`` or ``</p>`` creates an empty element."""
        if tag in ("br", "p") and not self._open_tags[tag]:
            self._start(tag, "")
        self._close(tag)

    def _is_ended_by(self, tag: str) -> bool:
        innermost = self._open_blocks[-1].tag
        return innermost == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ())

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                if not element.is_unseen:
                    self._end_block()
                self._open_blocks.pop()
            if element.tag == tag:
                break

    def _add_text(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_unseen:
            self._parts.append(unescape(data))
            size = len(data.strip())
            self._link_chars += current.is_link and size
            self._has_text |= size > 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._open_blocks[-1], self._link_chars))
                self._open_blocks[-1].size += len(text)
            self._parts, self._link_chars, self._has_text = [], 0, False

    def _finish(self) -> None:
        self._end_block()
        for element in reversed(self._elements):
            element.parent.size += element.size
            element.parent.has_title |= element.has_title or element.tag in (
                "h1",
                "main",
            )
        self._set_contexts()
        wrappers = _find_layout_wrappers(
            self._elements, self._open[0].size, _has_article_content(self.blocks)
        )
        for element in wrappers:
            element.role = CONTENT_ROLE if element.tag == "article" else None
        if wrappers:
            self._set_contexts()

    def _set_contexts(self) -> None:
        if any(
            element.role == CONTENT_ROLE and element.size for element in self._elements
        ):
            self._open[0].context = frozenset(["outside_content"])
        for element in self._elements:
            _inherit_context(element)


def _has_article_content(blocks: list[Block]) -> bool:
    """Return whether the non-boilerplate blocks include an ``h1`` and enough non-link text for an article."""
    content_blocks = [
        block for block in blocks if "furniture" not in block.element.context
    ]
    prose_chars = sum(len(block.text) - block.link_chars for block in content_blocks)
    return prose_chars >= _MIN_ARTICLE_CHARS and any(
        block.element.tag == "h1" for block in content_blocks
    )


def _find_layout_wrappers(
    elements: list[Element], page_size: int, has_article: bool
) -> list[Element]:
    """Find wrappers with a misleading boilerplate role, such as a "sidebar-right" layout or a form around the page.

    A wrapper contains either a title and most of the page's text, or the largest content element of a page that has
    no other article.
    """
    candidates = (
        element
        for element in elements
        if not has_article and _is_article_candidate(element)
    )
    current = max(candidates, key=lambda element: element.size, default=None)
    content_ancestors = set()
    while current and current.has_title:
        content_ancestors.add(current)
        current = current.parent

    def is_wrapper(element: Element) -> bool:
        if element in content_ancestors:
            return element.tag not in ("aside", "dialog", "footer")
        is_comment_thread = has_article and element.role == "comments"
        is_boilerplate_tag = _TAG_ROLES.get(element.tag) not in (
            None,
            CONTENT_ROLE,
            "form",
        )
        return (
            element.has_title
            and 2 * element.size > page_size
            and not (is_comment_thread or is_boilerplate_tag)
        )

    return [
        element
        for element in elements
        if element.role not in (None, CONTENT_ROLE) and is_wrapper(element)
    ]


def _is_article_candidate(element: Element) -> bool:
    return element.role == CONTENT_ROLE and (
        element.tag in _TAG_ROLES or element.size >= _MIN_ARTICLE_CHARS
    )


def _has_sibling_title(element: Element) -> bool:
    return element.parent.has_title and not (
        element.has_title or element.tag in _TEXT_BLOCK_TAGS
    )


def _inherit_context(element: Element) -> None:
    """Derive an element's context from its parent's. Context features come from a fixed vocabulary."""
    # Reset the context at a main element, which is only nested in boilerplate if an earlier tag was left unclosed.
    context = frozenset() if element.tag == "main" else element.parent.context
    role = element.role
    if (
        role == CONTENT_ROLE
        and "furniture" in context
        and element.tag not in _TAG_ROLES
    ):
        role = None
    elif (
        role == "header"
        and f"role:{CONTENT_ROLE}" in context
        and not _has_sibling_title(element)
    ):
        role = "headline"
    if role == CONTENT_ROLE:
        context -= {"outside_content"}
    elif role not in (None, "headline"):
        context |= {"furniture"}
    if role:
        context |= {f"role:{role}"}
    if element.tag in _STRUCTURAL_TAGS or (role and element.tag in _TAG_ROLES):
        context |= {f"in:{element.tag}"}
    element.context, element.nearest_role = context, role or element.parent.nearest_role
