"""Ancestor, position and text features for classifying page blocks as article content or boilerplate.

Features are named ``<group>:<detail>`` so that training can mask entire groups.
"""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

from terracelake.llm.html_blocks import Block, Element, Page

IN_ARTICLE = "article:inside"
FURNITURE = "role:furniture"
ALL_LINKS = "links:3-thirds"

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate or content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr legal login "
    "masthead menu meta modal nav navbar navigation newsletter notice pager pagination popup promo promotion "
    "recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe "
    "tags teaser toolbar topbar widget".split()
)
# Captions that introduce boilerplate sections, and phrases found in legal and promotional notices.
BOILERPLATE_CAPTION = re.compile(
    r"\W*(\d+ |reader |leave an? )?(comments?|repl(y|ies)|responses|related( \w+)?|advert\w*|sponsored)[\W\d]*",
    re.IGNORECASE,
)
NOTICE_PHRASES = (
    "©",
    "all rights reserved",
    "use cookies",
    "uses cookies",
    "privacy policy",
    "our newsletter",
)
HEADER_WORDS = frozenset({"head", "header"})
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

_PARAGRAPH_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
_CONTAINER_TAGS = frozenset(
    "article aside body div footer header main nav section".split()
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?=[\s=]|$)|aria-hidden=["']?true|display\s*:\s*none""", re.IGNORECASE
)
_MAIN_ROLE = re.compile(r"""\srole\s*=\s*["']?main\b""", re.IGNORECASE)
_MAX_NOTICE_CHARS = 300
_SENTENCE_ENDS = (".", "!", "?", "…", "。", '"', "”")


def extract_block_features(page: Page) -> list[list[str]]:
    """Return a list of features for each block of a page."""
    if not page.blocks:
        return []
    features_by_element = _collect_ancestor_features(page)
    prose_lengths = [
        _count_prose_chars(block, features_by_element[block.element])
        for block in page.blocks
    ]
    headline_idx = next(
        (
            idx
            for idx, block in enumerate(page.blocks)
            if block.element.tag == "h1" and prose_lengths[idx]
        ),
        None,
    )
    prose_offsets = [0, *accumulate(prose_lengths)]
    candidates = [
        element
        for element in page.elements
        if prose_offsets[element.stop] > prose_offsets[element.first]
    ]
    regions = {
        "article": _select_best_element(
            (element for element in candidates if element.tag == "article"),
            prose_offsets,
            headline_idx,
        ),
        "main": _select_best_element(
            filter(_is_main, candidates), prose_offsets, headline_idx
        ),
        "core": _find_densest_element(page, prose_lengths, headline_idx),
        "story": _find_headline_container(page, prose_offsets, headline_idx),
    }
    features = []
    for idx, (block, flow_feature) in enumerate(
        zip(page.blocks, _flow_features(page, prose_lengths, headline_idx))
    ):
        ancestor_features = features_by_element[block.element]
        region_features = [
            f"{name}:{'inside' if region.holds(idx) else 'outside'}"
            for name, region in regions.items()
            if region
        ]
        markup_features = ["bias:", f"leaf:{block.element.tag}", *ancestor_features]
        features.append(
            [
                *markup_features,
                *region_features,
                flow_feature,
                *_text_features(block, ancestor_features),
            ]
        )
    return features


def _extract_name_words(element: Element) -> set[str]:
    values = _NAME_ATTRIBUTE.findall(element.attributes) if element.attributes else ()
    return {
        element.tag,
        *(word.lower() for value in values for word in _NAME_WORD.findall(value)),
    }


def _collect_ancestor_features(page: Page) -> dict[Element, frozenset[str]]:
    """Map each element to its tag and role features, including those inherited from its ancestors.

    An element with a headline and either most of the page's text or a content keyword is treated as the article
    wrapper, even if it also has a boilerplate name such as "with-sidebar".
    """
    text_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    headlines_before = [
        0,
        *accumulate(block.element.tag == "h1" for block in page.blocks),
    ]
    features_by_element = {page.elements[0]: frozenset()}
    for element in page.elements[1:]:
        parent_features = features_by_element[element.parent]
        words = _extract_name_words(element)
        own_features = [f"ancestor:{element.tag}"]
        is_content = not CONTENT_WORDS.isdisjoint(words)
        is_page_header = not (
            is_content
            or "role:content" in parent_features
            or HEADER_WORDS.isdisjoint(words)
        )
        has_most_text = (
            2 * (text_offsets[element.stop] - text_offsets[element.first])
            > text_offsets[-1]
        )
        is_wrapper = headlines_before[element.stop] > headlines_before[
            element.first
        ] and (has_most_text or is_content)
        if not is_wrapper and (
            is_page_header or _is_marked_as_boilerplate(page, element, words)
        ):
            own_features.append(FURNITURE)
        elif is_content:
            own_features.append("role:content")
        features_by_element[element] = parent_features.union(own_features)
    return features_by_element


def _is_marked_as_boilerplate(page: Page, element: Element, words: set[str]) -> bool:
    if (
        element.tag in BOILERPLATE_TAGS
        or not BOILERPLATE_WORDS.isdisjoint(words)
        or _HIDDEN.search(element.attributes)
    ):
        return True
    return element.stop > element.first and bool(
        BOILERPLATE_CAPTION.fullmatch(page.blocks[element.first].text)
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or bool(_MAIN_ROLE.search(element.attributes))


def _select_best_element(
    elements: Iterable[Element], prose_offsets: list[int], headline_idx: int | None
) -> Element | None:
    """Return the best element, ranked first by whether it contains the headline and then by prose length."""

    def rank_key(element: Element) -> tuple[bool, int]:
        return (
            headline_idx is not None and element.holds(headline_idx),
            prose_offsets[element.stop] - prose_offsets[element.first],
        )

    return max(elements, key=rank_key, default=None)


def _flow_features(
    page: Page, prose_lengths: list[int], headline_idx: int | None
) -> list[str]:
    """Label each block by whether it belongs to the first flow with substantial prose after the headline.

    A flow groups the blocks of one container, or of sibling containers with the same tag and attributes. A table
    cell counts as a container only if it contains multiple blocks.
    """
    flow_keys = {}
    for element in page.elements:
        has_multiple_blocks = element.stop - element.first > 1
        if has_multiple_blocks and (
            element.tag == "td" or element.tag == "div" and not element.attributes
        ):
            flow_keys[element] = element
        elif element.tag in _CONTAINER_TAGS:
            flow_keys[element] = element.parent, element.tag, element.attributes
        else:
            flow_keys[element] = flow_keys[element.parent]
    flows = [flow_keys[block.element] for block in page.blocks]
    flow_sizes = Counter()
    for idx in range(0 if headline_idx is None else headline_idx + 1, len(flows)):
        flow_sizes[flows[idx]] += prose_lengths[idx]
    threshold = max(flow_sizes.values(), default=0) / (1 if headline_idx is None else 4)
    body_flow = next(
        (flow for flow, size in flow_sizes.items() if size >= threshold), None
    )
    return [
        "flow:body" if flow == body_flow or idx == headline_idx else "flow:other"
        for idx, flow in enumerate(flows)
    ]


def _find_densest_element(
    page: Page, prose_lengths: list[int], headline_idx: int | None
) -> Element | None:
    """Return the element with the highest prose score.

    Its own paragraphs get full weight and its children's get half. Containing the headline doubles the score.
    """
    scores: Counter[Element] = Counter()
    for block, prose_length in zip(page.blocks, prose_lengths):
        container = (
            block.element.parent
            if block.element.tag in _PARAGRAPH_TAGS
            else block.element
        )
        if prose_length:
            scores[container] += 2 * prose_length
            scores[container.parent or container] += (
                prose_length if container.parent else 0
            )
    for element in scores:
        scores[element] *= (
            2 if headline_idx is not None and element.holds(headline_idx) else 1
        )
    return max(scores, key=scores.get, default=None)


def _find_headline_container(
    page: Page, prose_offsets: list[int], headline_idx: int | None
) -> Element | None:
    """Return the smallest element containing the headline and at least one eighth of the prose after it."""
    if headline_idx is None:
        return None
    element = page.blocks[headline_idx].element
    start = prose_offsets[headline_idx + 1]
    while (
        element.parent
        and 8 * (prose_offsets[element.stop] - start) < prose_offsets[-1] - start
    ):
        element = element.parent
    return element


def _link_chars(block: Block, ancestor_features: frozenset[str]) -> int:
    """Count link characters, ignoring article headlines because they often link to the article itself."""
    return (
        0
        if block.element.tag == "h1" and "role:content" in ancestor_features
        else block.link_chars
    )


def _count_prose_chars(block: Block, ancestor_features: frozenset[str]) -> int:
    return (
        0
        if FURNITURE in ancestor_features
        else len(block.text) - _link_chars(block, ancestor_features)
    )


def _text_features(block: Block, ancestor_features: frozenset[str]) -> list[str]:
    features = [
        f"text:length-{min(len(block.text).bit_length(), 10) // 2}",
        f"links:{round(3 * _link_chars(block, ancestor_features) / len(block.text))}-thirds",
        "text:sentence" if block.text.endswith(_SENTENCE_ENDS) else "text:fragment",
    ]
    is_notice = len(block.text) <= _MAX_NOTICE_CHARS and any(
        phrase in block.text.lower() for phrase in NOTICE_PHRASES
    )
    return [*features, "text:notice"] if is_notice else features
