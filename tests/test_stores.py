"""Tests for extracting store cards from crawled pages. All markup, names and addresses are synthetic."""

import re
from html import escape

import pytest

from terracelake.jobs.stores.cards import store_cards
from terracelake.jobs.stores.locations import store_locations_extract
from tests.comparing import collect_sorted_rows, run_sql
from tests.making import add_input_files


@pytest.mark.parametrize(
    ("chain", "html", "cards"),
    [
        (
            "Zevramart",
            "<DIV CLASS=x_ShopCard1><div>A<div>b</div></div><p>x</p><div> </div></DIV>",
            [("Ab", "")],
        ),
        (
            "Zevramart",
            '<div class="ShopCard"><span><div>deep</div></span></div>',
            [(None, None)],
        ),
        (
            "Zevramart",
            '<li class="ShopCard"><div>A</div></li><div id="ShopCard" class></div>',
            [],
        ),
        (
            "Zevramart",
            '<div title="a>b" class="ShopCard"><img src=x><div>A</b></div><div>cut off',
            [("A", "cut off")],
        ),
        (
            "Okkiway",
            "<a class='w blurb_container'><i><p>1<br/>B&nbsp; &amp;lt;<!-- c -->!<p>2</i></a>",
            [(None, "1 B &lt;!")],
        ),
        (
            "Okkiway",
            '<div class="blurb_container"><h4>A<script>x("<p>")</script></h4></div><p>after</p>',
            [("A", None)],
        ),
        (
            "Okkiway",
            '<div class="blurb_container_ad"></div><!-- <div class="blurb_container"></div> -->',
            [],
        ),
        ("Okkiway", "", []),
    ],
)
def test_parses_store_cards(chain, html, cards):
    assert store_cards(chain, html) == cards


def test_stores_round_trip_through_html_and_csv(spark, tmp_path):
    stores = [(f'Shop "{n}" & Co', f"{n}, Đường <A>") for n in range(300)] + [
        ("", "\\N")
    ] * 2
    html = "".join(
        f'<div class="ShopCard"><div>{escape(name)}</div><div>{escape(address)}</div></div>'
        for name, address in stores
    )
    pages = [
        ("Zevramart", html),
        ("Other", html),
        ("Zevramart", None),
        ("Okkiway", html),
    ]
    rows = [
        {"page_id": page_id, "store_chain": chain, "html": page}
        for page_id, (chain, page) in enumerate(pages)
    ]
    source_dir = add_input_files(tmp_path, store_pages=rows)
    actual = collect_sorted_rows(
        store_locations_extract(spark, source_dir),
        "page_id",
        "card_no",
        "store_name",
        "store_address",
    )
    assert actual == [(0, card_no, *store) for card_no, store in enumerate(stores, 1)]


def test_extracts_all_visible_cards_from_sample(spark, sample):
    expected = {}
    for page in run_sql("FROM store_pages WHERE html IS NOT NULL", sample).to_pylist():
        visible_html = re.sub(
            r"<!--.*?-->|<script>.*?</script>", "", page["html"], flags=re.DOTALL
        )
        expected[page["page_id"]] = len(
            re.findall(r"ShopCard|blurb_container\b", visible_html)
        )
    counts_df = store_locations_extract(spark, sample).groupBy("page_id").count()
    assert dict(collect_sorted_rows(counts_df)) == {
        page_id: card_count for page_id, card_count in expected.items() if card_count
    }
