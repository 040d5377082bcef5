"""Parse the block structure of possibly malformed HTML pages into flat arrays of nodes in document order.

A node is a block element, an inline element with informative attributes, or a *run* of text between two
boundaries of such elements. The runs between two block element boundaries form a *block*.
Other inline markup is flattened into the text. Scripts, styles and similar elements are skipped with their content.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Block elements by role. Custom elements get the "box" role, and all other tags are treated as inline.
TAG_ROLES = {
    "box": "html head body div center hgroup",
    "section": "section details",
    "figure": "figure figcaption summary",
    "article": "article",
    "main": "main",
    "paragraph": "p blockquote pre",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend",
    "control": "button select option label svg canvas object video audio",
}

# Tokens in class, id and role attributes that indicate an element's purpose.
ATTRIBUTE_TOKENS = {
    "named_content": "article body content entry main post story text prose",
    "named_menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "named_header": "header masthead banner topbar logo hdr",
    "named_footer": "footer contentinfo copyright legal colophon ftr foot",
    "named_sidebar": "sidebar side aside complementary widget related recommended popular trending rail",
    "named_advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "named_notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer",
    "named_form": "form search login signup subscribe newsletter share sharing social",
    "named_comments": "comment comments reply replies respond responses discussion",
}

# Ambiguous attribute tokens: common words that also appear in topic names and in an article's own section names.
COMMON_TOKENS = """menu navigation skip banner logo copyright legal foot side complementary related recommended
    popular trending rail advertising promotion sponsor cookie cookies consent gdpr notice alert dialog form search
    share sharing social respond responses discussion""".split()
# Leading tokens indicating that a name only describes an element's topic or the page's state.
QUALIFIER_TOKENS = "tag category topic has with without no is show".split()

# Features of a boilerplate name match, in order: a role attribute or unambiguous token, only boilerplate tokens,
# a leading boilerplate token, an attribute other than id, and no leading qualifier.
NAME_FEATURES = ["plain_word", "whole_name", "leading_word", "in_class", "unqualified"]

FEATURE_BITS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*TAG_ROLES, *ATTRIBUTE_TOKENS, *NAME_FEATURES, "inline", "hidden", "text"]
    )
}

# On training pages, this attribute labels an element and its descendants as main content ("1") or not ("0").
LABEL_ATTRIBUTE = "data-main"

_TAG_FLAGS = {
    tag: FEATURE_BITS[role] for role, tags in TAG_ROLES.items() for tag in tags.split()
}
_TOKEN_FLAGS = {
    token: FEATURE_BITS[role]
    for role, tokens in ATTRIBUTE_TOKENS.items()
    for token in tokens.split()
}
_COMMON_TOKEN_SET = frozenset(COMMON_TOKENS)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# The open elements that a start tag implicitly closes, in addition to <p> and <head>.
_EXTRA_IMPLICIT_CLOSES = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_IMPLICIT_CLOSES = {"option": {"option"}} | {
    tag: {"p", "head", *_EXTRA_IMPLICIT_CLOSES.get(tag, "").split()}
    for tag, flag in _TAG_FLAGS.items()
    if flag != FEATURE_BITS["control"]
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z) | [!?][^>]*>?
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(frozen=True)
class Forest:
    """The DOM nodes of a batch of pages. Node i's subtree spans the indices from i up to ``ends[i]``, exclusive.

    A page's root is its own parent. Only runs have ``texts``, ``link_chars`` and ``labels``, and they inherit their
    element's feature flags (``marks``). ``breaks`` and ``gaps`` are running counts of block ends and of spaces
    between runs.
    """

    parents: np.ndarray
    depths: np.ndarray
    ends: np.ndarray
    marks: np.ndarray
    link_chars: np.ndarray
    labels: np.ndarray
    breaks: np.ndarray
    gaps: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        """Parse HTML pages in linear time and space."""
        builder = _TreeBuilder()
        for page in pages:
            builder.add_page(page)
        *numeric_fields, texts = zip(*builder.nodes)
        return cls(*np.array(numeric_fields, np.int64), list(texts))

    def has(self, *names: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the named feature flags."""
        return self.marks & sum(FEATURE_BITS[name] for name in names) != 0

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, roots first."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Join the runs selected by ``mask`` into one text per page, with one block per line."""
        runs = np.flatnonzero(mask & self.has("text"))
        is_separated = [
            np.diff(counts[runs], prepend=0) > 0 for counts in (self.breaks, self.gaps)
        ]
        separators = np.select(is_separated, ["\n", " "], "")
        parts = [
            separator + self.texts[run]
            for separator, run in zip(separators.tolist(), runs.tolist())
        ]
        page_starts = np.searchsorted(runs, np.flatnonzero(self.depths == 0)).tolist()
        return [
            "".join(parts[start:end]).lstrip()
            for start, end in pairwise([*page_starts, len(parts)])
        ]


class _OpenElement(NamedTuple):
    """An unclosed element. ``block`` is its own tag if it is a block element, else its nearest block ancestor's."""

    tag: str
    block: str
    number: int
    marks: int
    label: bool
    hides_text: bool


class _TreeBuilder:
    """Builds nodes from tags and text, implicitly closing unclosed elements much as a browser would."""

    def __init__(self):
        self.nodes: list[list] = []
        self.open: list[_OpenElement] = []
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.attributes: dict[str, tuple[int, bool | None]] = {"": (0, None)}
        self.link_chars = 0
        self.breaks = 0
        self.gaps = 0
        self.in_link = False
        self.after_break = False

    def add_page(self, html: str) -> None:
        self._start("", 0, False)
        parts = _MARKUP.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self._text(parts[0])
        for is_end, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._tag(tag.lower(), bool(is_end), attributes)
            if text:
                self._text(text)
        self.in_link = False
        while self.open:
            self._close()

    def _tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if attributes not in self.attributes:
            self.attributes[attributes] = _parse_attributes(attributes)
        (flags, label), is_block = (
            self.attributes[attributes],
            tag in _TAG_FLAGS or "-" in tag,
        )
        if is_block or tag == "hr" or (tag == "br" and self.after_break):
            self._end_block()
        if is_end and tag != "br":
            while self.open_tags[tag] and self._close() != tag:
                pass
            self.in_link = self.in_link and not is_block and tag != "a"
        elif is_block:
            while self.open[-1].block in _IMPLICIT_CLOSES.get(tag, ()):
                self._close()
            self._start(tag, flags | _TAG_FLAGS.get(tag, FEATURE_BITS["box"]), label)
            if tag == "svg" and attributes.endswith("/"):
                self._close()
        elif tag in ("br", "hr"):
            self.pieces.append(" ")
            self.after_break = True
        else:
            self.in_link |= tag == "a"
            # An unflagged element inside a flagged one with the same tag is a node too, so its end tag closes only it.
            if (
                (flags or self.open_tags[tag])
                and tag not in _VOID_TAGS
                and not attributes.endswith(('"/', "'/", " /"))
            ):
                self._end_run()
                self._start(tag, flags | FEATURE_BITS["inline"], label)

    def _text(self, text: str) -> None:
        if self.open[-1].hides_text:
            return
        if "&" in text:
            # Truncate numeric references: Python rejects ints with thousands of digits, and eight already exceed Unicode.
            text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self.pieces.append(text)
        self.link_chars += len(text) * self.in_link
        self.after_break = self.after_break and text.isspace()

    def _end_run(self) -> None:
        if not self.pieces:
            return
        raw_text = "".join(self.pieces)
        element = self.open[-1]
        self.gaps += raw_text[:1].isspace()
        if text := " ".join(raw_text.split()):
            node_fields = [
                element.number,
                len(self.open),
                len(self.nodes) + 1,
                element.marks | FEATURE_BITS["text"],
            ]
            self.nodes.append(
                [
                    *node_fields,
                    min(self.link_chars, len(text)),
                    element.label,
                    self.breaks,
                    self.gaps,
                    text,
                ]
            )
        self.pieces, self.link_chars, self.gaps = (
            [],
            0,
            self.gaps + raw_text[-1:].isspace(),
        )

    def _end_block(self) -> None:
        self._end_run()
        self.breaks, self.after_break = self.breaks + 1, False

    def _start(self, tag: str, flags: int, label: bool | None) -> None:
        index = len(self.nodes)
        parent = (
            self.open[-1] if self.open else _OpenElement("", "", index, 0, False, False)
        )
        self.nodes.append(
            [parent.number, len(self.open), None, flags, 0, False, 0, 0, ""]
        )
        block, hides_text = tag, False
        if flags & FEATURE_BITS["inline"]:
            block = parent.block
            hides_text = parent.hides_text or flags & FEATURE_BITS["hidden"] > 0
        self.open.append(
            _OpenElement(
                tag,
                block,
                index,
                flags,
                parent.label if label is None else label,
                hides_text,
            )
        )
        self.open_tags[tag] += 1

    def _close(self) -> str:
        element = self.open[-1]
        if element.marks & FEATURE_BITS["inline"]:
            self._end_run()
        else:
            self._end_block()
        self.open_tags[self.open.pop().tag] -= 1
        self.nodes[element.number][2] = len(self.nodes)
        return element.tag


def _parse_attributes(text: str) -> tuple[int, bool | None]:
    """Parse an element's attributes into its feature flags and its label, if any."""
    values = {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(text)}
    flags = 0
    for attribute in ("class", "id", "role", "itemprop", "rel"):
        for name in values.get(attribute, "").split():
            flags |= _attribute_token_flags(
                [token.lower() for token in _TOKEN.findall(name)], attribute
            )
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(values.get("style", ""))
    ):
        flags |= FEATURE_BITS["hidden"]
    return flags, values[LABEL_ATTRIBUTE] != "0" if LABEL_ATTRIBUTE in values else None


def _attribute_token_flags(tokens: list[str], attribute: str) -> int:
    roles = [_TOKEN_FLAGS.get(token, 0) for token in tokens]
    boilerplate = [
        token
        for token, role in zip(tokens, roles)
        if role not in (0, FEATURE_BITS["named_content"])
    ]
    if not boilerplate:
        return sum(set(roles))
    is_unambiguous = attribute == "role" or not _COMMON_TOKEN_SET.issuperset(
        boilerplate
    )
    features = [
        is_unambiguous,
        boilerplate == tokens,
        boilerplate[0] == tokens[0],
        attribute != "id",
        tokens[0] not in QUALIFIER_TOKENS,
    ]
    return sum(set(roles)) + sum(
        FEATURE_BITS[name] for name, is_set in zip(NAME_FEATURES, features) if is_set
    )
