"""Tests for extracting records from stored pages. The malformed markup in this module is synthetic."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelflens.extraction import pages
from shelflens.extraction.cards import find_cards
from shelflens.extraction.fallback import extract_with_fallback
from shelflens.extraction.layouts import (
    PAGE_MARKER_SELECTORS,
    PRODUCT_ID_PATTERN,
    SPECS,
)
from shelflens.extraction.markup import Page
from shelflens.extraction.matching import compile_selector, select
from shelflens.extraction.spec import Field, ExtractionSpec, extract_records, read_pages
from shelflens.plans import pages as plans
from shelflens.schemas import SCRAPED_FIELDS, SOURCES
from shelflens.sources.tables import read_table
from tests import by_hand
from tests.support import (
    assert_same_rows,
    rows_of,
    read_table_rows,
    table,
    collect_sorted,
)

ORIGIN = "https://shop.example"


def texts(html, selector):
    page = Page(html)
    return [page.text(element) for element in select(page, compile_selector(selector))]


@pytest.mark.parametrize(
    ("html", "selector", "expected"),
    [
        ("<ul><li>a<li>b<ul><li>c</ul>d<li>e</ul>f", "li", ["a", "bcd", "c", "e"]),
        ("<li><div>a<li>b", "li", ["a", "b"]),
        ("<p>a<p>b<div>c</div>d</p>", "p", ["a", "b", ""]),
        ("<p><b>a<p>b</b>c", "b", ["a", "b"]),
        ("<li><a href=x>a<li>b", "li a", ["a", "b"]),
        ("<li><a href=/x><b><i><u><s><em><strong>one<li>two", "li a", ["one", "two"]),
        ("<p><b><b><b><b>a<p id=next>b", "#next b", ["b"] * 3),
        (
            "<a href=/dp/A1><div class=zg-item>Name</a> more</div>",
            ".zg-item, .zg-item a",
            ["Name more", "Name"],
        ),
        ("<b>1<i>2<p>3</b>4</p>5</i>6", "b, i, p", ["12", "2", "345", "34", "3"]),
        (
            "<table><tr><td>Weight</td><td>1 kg</td>stray</tr></table>",
            "body, tr",
            ["strayWeight1 kg", "Weight1 kg"],
        ),
        (
            "<table><b><tr><td>aaa</td></tr>bbb</table>ccc",
            "b, table",
            ["", "bbb", "aaa", "ccc"],
        ),
        ("<a>a<a>b", "a", ["a", "b"]),
        ("<span><div>a</span>b</div>c", "div", ["ab"]),
        ("<div>a</span></i>b</div>c", "div", ["ab"]),
        ("<table><td>a<td>b<tr><th>c</table>d", "table tbody tr", ["ab", "c"]),
        ("<table><tr><td><b>a<td>b</table>", "b", ["a"]),
        ("<div><table><tr><td>a</div>b</table></div>c", "div", ["ab"]),
        ("<tr><td>a", "td", []),
        ("<h1>a<h2>b</h3>c", "h1, h2", ["a", "b"]),
        ("<dl><dt>a<dd>b<dt>c", "dt, dd", ["a", "b", "c"]),
        ("<div/>a<br>b<img src=x>c", "div", ["abc"]),
        ("<svg><path/>a</svg>", "path", [""]),
        ("<DIV CLASS=x title='a > b' class=y>a</DIV>", "div.x[title='a > b']", ["a"]),
        ("<i class='card-x xcard Card'>a</i><i class='a\ncard'>b</i>", ".card", ["b"]),
        (
            "<p>a<script>'<p>x</p>'</script><style>p{}</style><!-- <p>y --><template><p>z</template>b",
            "p",
            ["ab"],
        ),
        (
            "<svg><title/><style/><script a='b'/><template/></svg><article><p>one</p></article>",
            "article p",
            ["one"],
        ),
        ("<svg></svg><p>a<style/><p>still a style sheet", "p", ["a"]),
        (
            '<p>a<script><!-- document.write("<script>x</script><p>ad</p>") --></script>b',
            "p",
            ["ab"],
        ),
        (
            "<p>a<script><!--</script>b<script><!--><script></script>c<script><!--<script>--></script>d",
            "p",
            ["abcd"],
        ),
        (
            "<template><template></template><p>hidden</p></template></template><p>shown",
            "p",
            ["shown"],
        ),
        (
            "<p>a<template><svg><title/></svg><!--</template>--></p>x</template>b<template>c",
            "p",
            ["ab"],
        ),
        ("<title>a <p></title><p>b", "body, p", ["b", "b"]),
        ("<body>a</body></html>b", "body", ["ab"]),
        (
            "<p> a&nbsp;\n&amp;\u3000&#x27;b&#39; < c &lt;d&gt; &amp",
            "p",
            ["a & 'b' < c <d> &"],
        ),
        ("<a href='?a&copy=1&amp;b'>x</a>", "[href='?a&copy=1&b']", ["x"]),
        ('<p>a<p class="cut > off', "p", ["a"]),
        ("<p>a<!-- cut <p>off", "p", ["a"]),
        ("<p>a</", "p", ["a</"]),
        (
            "<b>by <i>Ann</i></b><b>By Bo</b><b href>by Cy</b>",
            "b:contains('by '):not([href])",
            ["by Ann"],
        ),
        ("<b id=z>1</b><i>2</i><b>3</b>", "i, b, #z", ["1", "2", "3"]),
    ],
)
def test_html_parsing_matches_browser_behavior(html, selector, expected):
    assert texts(html, selector) == expected


TAGS = (
    "a b p li ul div table tr td svg script title body head h1 option template".split()
)
FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
FRAGMENTS += ["<a href=/dp/A>", "<a href=/dp/B>", *"<>'\"= x&"]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_parses_to_well_formed_tree(html):
    page = Page(html)
    assert len(page.named["body"]) == 1
    assert all(
        element.index < element.end and element.text_start <= element.text_end
        for element in page.elements
    )
    find_cards(PRODUCT_ID_PATTERN, html)


def test_extracts_bestseller_cards_after_svg_icon(spark):
    card = "<p class=zg-item><svg><title/></svg><b class=p13n-sc-truncate>{}</b>"
    page = {
        "page_type": "bestsellers",
        "html": card.format("Atlas") + card.format("Globe"),
    }
    cards_df = pages.extract_bestsellers(table(spark, "stored_pages", [page]))
    assert collect_sorted(cards_df, "product_name") == ["Atlas", "Globe"]


def test_deeply_nested_pages_do_not_hit_recursion_limit():
    assert texts("<div>" * 20_000 + "<b>x", "div b") == ["x"]


@pytest.mark.parametrize(
    "selector",
    ["", "a > b", "a + b", "a,", "li:first-child", "[a^=b]", "a:not(.b)", "[a]b", "*"],
)
def test_spec_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        ExtractionSpec("li", [Field("x", selector)])


def test_spec_defines_schema_and_fields_fall_back_to_base_element(spark):
    spec = ExtractionSpec(
        "#list .item",
        [
            Field("key", "[data-key]", "data-key"),
            Field("numbers", "#list b", take="all", capture="([0-9]+)"),
            Field("flagged", "i", take="exists"),
        ],
    )
    html = "<div id=list><p class=item data-key=own><b>a1</b><b>x</b><b>2</b>"
    html += "<p class=item data-key=outer><i data-key=inner>"
    df = extract_records(table(spark, "pages", [{"html": html}]), spec)
    assert df.dtypes[2:] == [
        ("key", "string"),
        ("numbers", "array<string>"),
        ("flagged", "boolean"),
    ]
    assert collect_sorted(df, *df.columns[1:]) == [
        (0, "own", ["1", "2"], False),
        (1, "inner", [], True),
    ]


def test_page_is_skipped_when_reader_raises(spark):
    pages_df = table(spark, "pages", [{"html": "7"}, {"html": "seven"}])
    parsed_df = read_pages(
        pages_df, {"any": lambda html: [[[str(int(html))]]]}, F.lit("any"), ["page_id"]
    )
    assert collect_sorted(parsed_df, "page_id", "found") == [(0, [[["7"]]]), (1, [])]


def extract_reference_records(data_dir, page_type):
    for page in read_table_rows(data_dir, "stored_pages"):
        if page["page_type"] == page_type:
            for record in by_hand.extract(page["html"], SPECS[page_type]):
                yield {
                    **page,
                    "product_id": page["anchor_id"],
                    "data_source": page_type,
                    **record,
                }


def absolute_url(link):
    return ORIGIN + link if link.startswith("/") else link


def product_id_from_url(url):
    return [*re.findall("/dp/([A-Z0-9]{10})", url), None][0]


def assert_matches_records(df, records):
    assert_same_rows(
        df, [{name: record[name] for name in df.columns} for record in records]
    )


@pytest.mark.parametrize(
    ("page_type", "plan"),
    [
        ("bestsellers", plans.extract_bestsellers),
        ("trends", plans.extract_trends),
        ("new_releases", plans.extract_new_releases),
        ("reviews", plans.extract_reviews),
        ("search", plans.extract_search_results),
    ],
)
def test_extraction_matches_reference_for_each_page_type(
    spark, data_dir, page_type, plan
):
    assert_matches_records(
        plan(spark, data_dir), extract_reference_records(data_dir, page_type)
    )


def test_product_details(spark, data_dir):
    expected = [
        {
            **page,
            "product_url": absolute_url(page["url"]),
            "product_id": page["product_id"] or product_id_from_url(page["url"]),
        }
        for page in extract_reference_records(data_dir, "product")
        if page["product_name"] is not None
    ]
    assert_matches_records(plans.extract_product_details(spark, data_dir), expected)


def test_extracts_records_from_generic_web_pages(spark, data_dir):
    page_rows = read_table_rows(data_dir, "pages")
    expected = [
        page | record
        for page in page_rows
        for record in by_hand.extract(page["html"], plans.LINKS_AND_ARTICLES)
    ]
    assert_matches_records(plans.extract_records(spark, data_dir), expected)


def test_category_discovery(spark, data_dir):
    categories = sorted(
        read_table_rows(data_dir, "categories"), key=lambda entry: entry["nav_pos"]
    )
    links = [
        record
        for record in extract_reference_records(data_dir, "categories")
        if record["category_url"] is not None
    ]
    expected = []
    for page in read_table_rows(data_dir, "stored_pages"):
        page_links = [link for link in links if link["page_id"] == page["page_id"]]
        entries = page_links or [
            entry
            for entry in categories
            if entry["is_fallback"] and page["page_type"] == "categories"
        ]
        targets = [
            i
            for i, e in enumerate(entries)
            if re.search("Electronics|Books|Toys & Games", e["category_name"])
        ]
        expected += [
            {
                **page,
                **entry,
                "category_pos": i,
                "from_fallback": not page_links,
                "selected": i in (targets or range(3)),
            }
            for i, entry in enumerate(entries)
        ]
    assert_matches_records(plans.discover_categories(spark, data_dir), expected)


def test_extraction_failures(spark, data_dir):
    page_rows = read_table_rows(data_dir, "stored_pages")
    for page in page_rows:
        page["sound"] = any(
            by_hand.extract(
                page["html"], ExtractionSpec(PAGE_MARKER_SELECTORS[page["page_type"]])
            )
        )
        page["fetch"] = (page["run_id"], page["page_type"], page["url"])
    successful_fetches = {page["fetch"] for page in page_rows if page["sound"]}
    expected = [
        {
            **page,
            "reason": "no_match" if page["html"] else "no_html",
            "recovered": page["fetch"] in successful_fetches,
        }
        for page in page_rows
        if not page["sound"]
    ]
    assert_matches_records(plans.extraction_failures(spark, data_dir), expected)


def cleaned(records, *page_keys):
    for record in records:
        if record["data_source"] == "bestsellers" and not record["product_name"]:
            parts = absolute_url(record["product_link"] or "").split("/")
            if len(parts) > 3:
                slug = parts[-1 - parts[-1].startswith("ref=")]
                record["product_name"] = (
                    slug.partition("?")[0].replace("-", " ").title()
                )
        record["n_keys"] = sum(
            record[field.name] is not None
            for field in SPECS[record["data_source"]].fields
        )
    return list(by_hand.clean_records(records, *page_keys))


def test_pages_to_clean_listings(spark, data_dir):
    records = [
        record
        for source in SOURCES
        for record in extract_reference_records(data_dir, source)
    ]
    assert_same_rows(
        plans.pages_to_clean_listings(spark, data_dir), cleaned(records, "page_id")
    )


def test_fallback_model_extracts_new_layouts_in_holdout_runs(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "redesigned_pages").selectExpr(
        "*", "'' AS origin", "'' AS anchor_id"
    )
    selector_cards_df = pages.explode_card_records(
        pages.parse_pages(pages_df.where("hash(run_id) > 0"), SOURCES)
    )
    recovered_df = extract_with_fallback(
        pages_df.join(selector_cards_df, "page_id", "left_anti")
    )

    def index_unique_cards(records):
        keyed = [
            (
                tuple(
                    map(row.get, ("run_id", "data_source", "category", "product_link"))
                ),
                row,
            )
            for row in records
        ]
        key_counts = Counter(key for key, _ in keyed)
        return {key: row for key, row in keyed if key_counts[key] == 1}

    actual = index_unique_cards(rows_of(recovered_df.where("extracted_by = 'model'")))
    expected = index_unique_cards(rows_of(selector_cards_df))
    matched_keys = actual.keys() & expected.keys()
    assert len(matched_keys) > 100 and {
        source for _, source, *_ in matched_keys
    } == set(SOURCES)
    for field in SCRAPED_FIELDS:
        correct_count = sum(
            (actual[key][field] or None) == (expected[key][field] or None)
            for key in matched_keys
        )
        assert correct_count / len(matched_keys) >= 0.9, field


def test_fallback_precision_and_recall_on_holdout_runs(spark, sample_dir):
    def collect_field_values(cards_df):
        linked_cards = (card for card in rows_of(cards_df) if card["product_link"])
        entries = (
            (card["new"], card["product_link"], name, card[name])
            for card in linked_cards
            for name in SCRAPED_FIELDS
        )
        return {entry for entry in entries if entry[-1] not in (None, "")}

    pages_df = read_table(spark, sample_dir, "redesigned_pages")
    join_keys = ["run_id", "page_type", "url"]
    holdout_df = pages_df.where(
        "run_id % 5 = 0 AND contains(html, '/dp/') AND endswith(html, '</html>')"
    )
    selector_cards_df = pages.explode_card_records(
        pages.parse_pages(holdout_df.withColumn("anchor_id", F.lit("")), SOURCES)
    )
    new_layouts_df = holdout_df.join(
        selector_cards_df, "page_id", "left_anti"
    ).selectExpr(*join_keys, "page_id AS new")
    page_pairs_df = new_layouts_df.join(
        holdout_df.join(selector_cards_df, "page_id", "left_semi"), join_keys
    ).select("new", "page_id")
    recovered_df = plans.model_fallback_extraction(spark, sample_dir).where(
        "origin = 'redesigned_pages'"
    )
    actual = collect_field_values(
        recovered_df.withColumnRenamed("page_id", "new").join(page_pairs_df, "new")
    )
    expected = collect_field_values(selector_cards_df.join(page_pairs_df, "page_id"))
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected)) > 0
    correct_counts, actual_counts, expected_counts = (
        Counter(name for _, _, name, _ in entries)
        for entries in (actual & expected, actual, expected)
    )
    field_scores = {
        name: correct_counts[name] / max(actual_counts[name], count)
        for name, count in expected_counts.items()
        if count >= 30
    }
    assert min(field_scores.values()) >= 0.9, field_scores


def test_find_cards_skips_recently_viewed_and_flags_strikethrough_prices():
    html = "<tr><td><a href=/dp/A>Kite</a><td><del>$9</del><b>$7</b></table><aside><li><a href=/dp/B>Seen</a>"
    [(*_, phrases, strikethrough_flags)] = find_cards(
        PRODUCT_ID_PATTERN, f"<table>{html}"
    )
    assert (phrases, strikethrough_flags) == (["Kite", "$9", "$7"], ["", "struck", ""])


def test_fallback_runs_only_where_selectors_fail_and_applies_same_cleaning(
    spark, data_dir
):
    listings_df = plans.recover_clean_listings(spark, data_dir)
    selector_listings_df = listings_df.where(
        "origin = 'stored_pages' AND extracted_by = 'selectors'"
    ).drop("origin", "extracted_by")
    assert_same_rows(
        selector_listings_df, plans.pages_to_clean_listings(spark, data_dir)
    )
    cards = rows_of(plans.model_fallback_extraction(spark, data_dir))
    failed_page_ids = set(
        collect_sorted(plans.extraction_failures(spark, data_dir), "page_id")
    )
    assert (
        cards
        and {card["page_id"] for card in cards if card["origin"] == "stored_pages"}
        <= failed_page_ids
    )
    assert_same_rows(
        listings_df.where("extracted_by = 'model'").drop("extracted_by"),
        cleaned(cards, "origin", "page_id"),
    )
