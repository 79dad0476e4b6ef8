"""Parse store cards from an HTML page. Cards contain arbitrarily nested tags, which regexes cannot handle."""

from collections.abc import Callable
from html.parser import HTMLParser
from xml.etree.ElementTree import Element

Card = tuple[Element | None, Element | None]

# Elements without an end tag, and elements whose content is not rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset("script style template".split())
# Elements whose start tag implicitly closes an open <p>.
_BLOCK_TAGS = frozenset(
    "address div dl footer form h1 h2 h3 h4 h5 h6 header hr ol p section table ul".split()
)


def _parse_shop_card(element: Element) -> Card | None:
    if element.tag != "div" or "ShopCard" not in element.get("class"):
        return None
    name, address, *_ = *element.findall("div"), None, None
    return name, address


def _parse_blurb_card(element: Element) -> Card | None:
    if "blurb_container" not in element.get("class").split():
        return None
    return element.find(".//h4"), element.find(".//p")


# Card parser for each chain. Each returns a card's name and address elements, or None if the element is not a card.
CARD_LAYOUTS: dict[str, Callable[[Element], Card | None]] = {
    "Zevramart": _parse_shop_card,
    "Okkiway": _parse_blurb_card,
}


def store_cards(chain: str, html: str) -> list[tuple[str | None, str | None]]:
    """Return the visible name and address text of each store card in document order. Missing fields are None."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    cards = filter(None, map(CARD_LAYOUTS[chain], parser.root.iter()))
    return [(_visible_text(name), _visible_text(address)) for name, address in cards]


def _visible_text(element: Element | None) -> str | None:
    return None if element is None else " ".join("".join(element.itertext()).split())


class _PageParser(HTMLParser):
    """Builds the element tree of a page, tolerating unclosed tags and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.root = Element("#page", {"class": ""})
        self._open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].tag == "p":
            self._open.pop()
        element = Element(
            tag,
            {
                "class": next((value for name, value in attrs if name == "class"), None)
                or ""
            },
        )
        if tag not in _HIDDEN_TAGS:
            self._open[-1].append(element)
        if tag == "br":
            element.text = " "
        if tag not in _VOID_TAGS:
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + data
        else:
            parent.text = (parent.text or "") + data
