"""Parse HTML into leaf blocks: runs of text between block-level tags, each with its position in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary table "
    "template td th tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element containing the page's blocks from index ``first`` up to, but excluding, ``stop``."""

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    stop: int = 0

    def holds(self, block_index: int) -> bool:
        """Return whether this element contains the block at ``block_index``, at any depth."""
        return self.first <= block_index < self.stop


@dataclass(slots=True)
class Block:
    """Text directly inside one ``element``. ``link_chars`` is the number of its characters inside links."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed page with ``blocks`` and ``elements`` in document order, root element first. Tolerates malformed HTML.

    Character references are decoded and whitespace is collapsed. Scripts, styles and comments are skipped. A single
    ``<br>`` becomes a space, and two in a row end the block.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("body", "", None, 0)]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, bool(closing_slash))
            if text:
                self._add_text(text)
        self._end_block()
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))
        self._pieces.append(text)
        self._link_chars += len(text.strip()) if self._in_link else 0
        self._after_break &= text.isspace()

    def _add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if not is_end_tag:
                self._open(tag, attributes)
            elif self._open_tags[tag]:
                self._in_link = False
                while self._close() != tag:
                    pass
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _open(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        self._current = Element(tag, attributes, self._current, len(self.blocks))
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self.blocks)
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._current)
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False
