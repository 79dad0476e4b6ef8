"""Tests for HTML block parsing, Viterbi decoding, and main text extraction from unseen layouts."""

import random
from itertools import product

import pytest

from terracelake.llm.crf import LinearChainCRF, fit_crf
from terracelake.llm.html_blocks import Page
from terracelake.llm.main_text import (
    DEFAULT_EXTRACTOR,
    extract_main_text,
    train_extractor,
)
from tests.llm.making import make_pages_df, generate_text

SEMANTIC_LAYOUT = """<header><p>{brand}</p><nav>{menu}</nav></header><div class="cookie-bar">{notice}</div><main><article>
    <header><h1>{title}</h1></header>{opening}<div class="advert">{advert}</div>{closing}<footer>{brand}</footer>
    </article><section id="comments"><article><p>{comment}</p></article></section></main><aside><p>{advert}</p></aside>
    <form><label>{brand}</label></form><footer><p>&copy; {notice}</p></footer>"""
NAMED_CLASS_LAYOUT = """<div id="topBar">{menu}</div><div class="page with-sidebar"><div class="post">
    <h1><a href="/self">{title}</a></h1>
    <div class="post-body">{opening}<div class="promo"><p>{advert}</p></div>{closing}</div></div>
    <div class="comment"><div class="content"><p>{comment}</p></div></div><div class="sidebar">{notice}</div></div>"""
OPAQUE_CLASS_LAYOUT = """<div class="x1">{menu}</div><div class="x2">{notice}</div><div class="x3"><h1>{title}</h1>
    {opening}{closing}</div><div class="x4"><div><p>{comment}</p></div></div><div class="x5">&copy; {brand}</div>"""
NESTED_LAYOUT = """<div><h1><a href="/">{brand}</a></h1>{menu}</div><main><div><h1>{title}</h1><div>{opening}{closing}</div>
    <div><div><p>{comment}</p></div><div><p>{advert}</p></div></div></div>
    <div><h3>Sponsored</h3>{notice}</div></main>"""
TABLE_LAYOUT = """<form><table><tr><td>{menu}<td><h1>{title}</h1>{opening}{closing}<td>{advert}
    <tr><td>&copy; {brand}</table></form>"""


def generate_page(seed: int, layout: str) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected article text."""
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    title = random_text(3, 8)
    heading = random_text(2, 4)
    list_item = random_text(3, 9)
    opening, closing = (
        [f"{random_text(4, 70)}." for _ in range(rng.randint(1, 4))] for _ in range(2)
    )
    html = layout.format(
        title=title,
        opening="".join(f"<p>{text}</p>" for text in opening),
        closing=f"<h2>{heading}</h2><ul><li>{list_item}</ul>"
        + "".join(f"<p>{text}" for text in closing),
        menu="<ul>"
        + "".join(f'<li><a href="/">{random_text(1, 2)}</a>' for _ in range(5))
        + "</ul>",
        **{
            name: f"{random_text(2, max_words)}."
            for name, max_words in {
                "brand": 3,
                "notice": 25,
                "advert": 15,
                "comment": 50,
            }.items()
        },
    )
    return html, "\n".join([title, *opening, heading, list_item, *closing])


def extract_texts(
    spark, model: LinearChainCRF, html_pages: list[str | None]
) -> list[str]:
    pages_df = make_pages_df(spark, [(None, None, html) for html in html_pages])
    return [
        text for (text,) in pages_df.select(extract_main_text("html", model)).collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a <b>b</b>c\n&amp;lt; &#233;&nbsp;d<p>e<br>f<br> <br>g",
            ["a bc &lt; é d", "e f", "g"],
        ),
        (
            '<title>t</title><script>var p="</p>";</script><!-- <p>x --><style>p{}</style><svg/>1 < 2',
            ["1 < 2"],
        ),
        (
            '<div title="a>b">one<div>two</div>three</span></p></div></div>four<a href="',
            ["one", "two", "three", "four"],
        ),
        (f"&#{'0' * 5_000}65;<!-- never closed <p>x", ["A"]),
    ],
    ids=["inline", "inert", "broken", "extreme"],
)
def test_parses_edge_case_html_into_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_viterbi_matches_brute_force():
    rng = random.Random(1)
    for length in [*range(8)] * 5:
        weights = {str(i): rng.gauss(0, 1) for i in range(length)}
        transitions = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)]
        scores = {
            labels: sum(w for w, label in zip(weights.values(), labels) if label)
            + sum(transitions[a][b] for a, b in zip(labels, labels[1:]))
            for labels in product([False, True], repeat=length)
        }
        assert tuple(
            LinearChainCRF(weights, transitions).decode([[name] for name in weights])
        ) == max(scores, key=scores.get)


def test_crf_training_learns_transition_weights():
    examples = [
        ([[feature], [], [], []], [feature == "on", feature != "on"] * 2)
        for feature in ("on", "off")
    ]
    model = fit_crf(examples, LinearChainCRF({}), stiffness=0.01)
    assert model.decode([["off"], [], [], [], [], []]) == [False, True] * 3


def test_extracts_articles_from_unseen_layouts(spark):
    model = train_extractor(
        make_pages_df(
            spark,
            [(n, None, generate_page(n, SEMANTIC_LAYOUT)[0]) for n in range(60)]
            + [(0, None, None)],
        )
    )
    for layout in (
        SEMANTIC_LAYOUT,
        NAMED_CLASS_LAYOUT,
        OPAQUE_CLASS_LAYOUT,
        NESTED_LAYOUT,
        TABLE_LAYOUT,
    ):
        html_pages, articles = zip(
            *(generate_page(seed, layout) for seed in range(100, 150))
        )
        assert (
            sum(map(str.__eq__, extract_texts(spark, model, html_pages), articles))
            >= 45
        ), layout


def test_explicit_labels_override_markup(spark):
    pages = [generate_page(seed, SEMANTIC_LAYOUT) for seed in range(40)]
    without_title = [(html, article.partition("\n")[2]) for html, article in pages]
    model = train_extractor(
        spark.createDataFrame(without_title[1:], "html string, wanted string"),
        "wanted",
        stiffness=1e-4,
    )
    assert extract_texts(spark, model, [pages[0][0]]) == [without_title[0][1]]


def test_extraction_handles_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(5_000)]
    html_pages = [
        None,
        "",
        "<nav>menu</nav>",
        "plain text",
        "<div>" * 20_000 + "deep",
        f"<article><p>{'<p>'.join(paragraphs)}",
    ]
    assert extract_texts(spark, DEFAULT_EXTRACTOR, html_pages) == [
        "",
        "",
        "",
        "plain text",
        "deep",
        "\n".join(paragraphs),
    ]
