"""Tests that check every extracted field on one synthetic page per page type to catch incorrect selectors."""

import pytest

from shelflens.extraction.layouts import SPECS
from shelflens.extraction.spec import extract_records
from tests.support import rows_of, table

CARD_TEMPLATE = """
<a href="/Kite/dp/B0_kite/ref=1"><img src=/kite.jpg><span class={name}> Red  Kite </span></a>
<span class={price}>$7.00</span><span class=a-price data-a-strike=true>$9.00</span>
<span class=a-icon-alt>4.5 out of 5</span><a class=a-size-small href=/talk>1,234</a>
<span class=a-size-small>by Ann</span><div class=a-row><span class=a-size-small>Flies well</span></div>
<span class=zg-item-category>Toys</span><span class=a-badge>Top</span><i class=a-icon-prime></i>
<span class=zg-badge-text>#2</span><span class=zg-badge-text2>was #9</span><span class=zg-percent-change>350%</span>
<span class=a-color-secondary>Sale</span><span class=a-color-secondary>5% coupon</span>
<span class=p13n-sc-sub-text>in Kites</span><span class=zg-release-date>June 1</span>
"""
LIST_CARD = CARD_TEMPLATE.format(name="p13n-sc-truncate", price="p13n-sc-price")
CAROUSEL_CARD = CARD_TEMPLATE.format(name="a-size-medium", price="a-color-price")
GRID_CARD = CARD_TEMPLATE.format(
    name="_p13n-zg-list-grid-desktop_style_productName__3CmSj",
    price="_p13n-zg-list-grid-desktop_price_p13n-sc-price__3mJ9Z",
)
EXPECTED_CARD_FIELDS = {
    "product_id": "B0_kite",
    "product_name": "Red Kite",
    "discounted_price": "$7.00",
    "actual_price": "$9.00",
    "rating": "4.5 out of 5",
    "review_count": "1,234",
    "card_category": "Toys",
    "image_url": "/kite.jpg",
    "product_link": "/Kite/dp/B0_kite/ref=1",
    "seller": "by Ann",
    "badge": "Top",
    "is_prime": True,
}
EXPECTED_RANKING_FIELDS = {
    "rank": "#2",
    "discount_percentage": "5% coupon",
    "bestseller_category": "in Kites",
}

PRODUCT_HTML = """
<input name=ASIN value=B1><h1 id=productTitle>Kite</h1><a id=bylineInfo>Windy</a>
<ul id=feature-bullets><li class=a-list-item>Light</ul><div id=productDescription><p>Red<p>Large</div>
<table id=productDetails_techSpec_section_1><tr><th>Dimensions <td>1 m<tr><th>Weight <td>90 g</table>
<table id=productDetails_detailBullets_sections1><tr><th>Best Sellers Rank <td>#2</table>
<p id=availability>In stock<p id=deliveryMessageMirId>Tomorrow<p id=merchant-info>Sold by Ann</p>
<a id=askATFLink><span class=a-size-base>3 questions</span></a>
<div id=warranty-information-row><span>1 year</span></div>
<div class="a-row a-spacing-micro"><label class=a-form-label>Colour</label></div>
<ol id=sp_detail><li class=a-carousel-card><h2><span>String</span></h2></ol>
"""
REVIEWS_HTML = """
<div class=review>Not in the list</div><div id=cm_cr-review_list><div class=review data-hook=review id=R1>
<b data-hook=review-title>Fun</b><i class=review-rating>5.0 out of 5</i><span data-hook=review-date>May 2</span>
<span data-hook=avp-badge></span><span class=a-profile-name>Bo</span><p class=review-text-content><span>It flies</span>
<p data-hook=helpful-vote-statement>2 people<p data-hook=review-image-gallery><img src=a.jpg><img src=b.jpg>
<p data-hook=review-video-gallery><video></video>
"""
SEARCH_HTML = """
<div data-component-type=s-search-result data-asin=B2><img class=s-image src=c.jpg>
<h2><a class=a-link-normal href=/dp/B2>Blue Kite</a></h2>
<span class=a-price><span class=a-offscreen>$6.00</span>6</span>
<i class=a-icon-star-small>4.0</i><div class=a-size-small><a class=a-link-normal>12</a></div>
<span class=a-badge-text>New</span><span class=a-color-secondary>Sponsored</span>
"""

PAGE_CASES = {
    "categories": (
        "<ul id=zg-left-col><li><a href=/toys> Toys </a></ul><li>Help",
        {"category_name": "Toys", "category_url": "/toys"},
    ),
    "bestsellers": (
        f"<div class=p13n-sc-uncoverable-faceout>{GRID_CARD}",
        {
            **EXPECTED_CARD_FIELDS,
            **EXPECTED_RANKING_FIELDS,
            "about_product": "Flies well",
        },
    ),
    "trends": (
        f"<li class=a-carousel-card>{CAROUSEL_CARD}",
        {
            **EXPECTED_CARD_FIELDS,
            "percent_change": "350%",
            "previous_rank": "was #9",
            "current_rank": "#2",
        },
    ),
    "new_releases": (
        f"<li class=zg-item>{LIST_CARD}",
        {**EXPECTED_CARD_FIELDS, **EXPECTED_RANKING_FIELDS, "release_date": "June 1"},
    ),
    "product": (
        PRODUCT_HTML,
        {
            "product_id": "B1",
            "product_name": "Kite",
            "brand": "Windy",
            "description": ["Light", "Red", "Large"],
            "technical_details": ["Dimensions 1 m", "Weight 90 g"],
            "product_info": ["Best Sellers Rank #2"],
            "dimensions": "Dimensions 1 m",
            "weight": "Weight 90 g",
            "availability": "In stock",
            "shipping_info": "Tomorrow",
            "sold_by": "Sold by Ann",
            "bestseller_rank": "Best Sellers Rank #2",
            "customer_questions": "3 questions",
            "warranty": "1 year",
            "variations": ["Colour"],
            "related_products": ["String"],
        },
    ),
    "reviews": (
        REVIEWS_HTML,
        {
            "review_id": "R1",
            "review_title": "Fun",
            "review_rating": "5.0 out of 5",
            "review_date": "May 2",
            "verified_purchase": True,
            "reviewer_name": "Bo",
            "review_text": "It flies",
            "helpful_votes": "2 people",
            "review_images": ["a.jpg", "b.jpg"],
            "review_video": True,
        },
    ),
    "search": (
        SEARCH_HTML,
        {
            "product_name": "Blue Kite",
            "product_id": "B2",
            "price": "$6.00",
            "rating": "4.0",
            "review_count": "12",
            "badge": "New",
            "is_prime": False,
            "is_sponsored": True,
            "image_url": "c.jpg",
            "product_link": "/dp/B2",
        },
    ),
}


@pytest.mark.parametrize("page_type", SPECS)
def test_extracts_all_fields_for_page_type(spark, page_type):
    html, expected = PAGE_CASES[page_type]
    records_df = extract_records(
        table(spark, "pages", [{"html": html}]), SPECS[page_type]
    )
    assert rows_of(records_df.drop("page_id", "list_pos")) == [expected]
