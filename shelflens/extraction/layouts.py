"""CSS selectors and extraction specs for the shop's page layouts. Update this file when a layout changes."""

from shelflens.extraction.spec import Field, ExtractionSpec

PRODUCT_LINK_SELECTOR = "a[href*='/dp/']"
PRODUCT_ID_PATTERN = r"/dp/([A-Za-z0-9_]+)"

# Product cards use a list, carousel or (on bestseller pages only) grid layout.
CARD_SELECTOR = ".zg-item, .a-carousel-card"
NAME_SELECTOR = ".p13n-sc-truncate, .a-size-medium"
PRICE_SELECTOR = ".p13n-sc-price, .a-color-price"
GRID_CARD_SELECTOR = ".p13n-sc-uncoverable-faceout"
GRID_NAME_SELECTOR = "._p13n-zg-list-grid-desktop_style_productName__3CmSj"
GRID_PRICE_SELECTOR = "._p13n-zg-list-grid-desktop_price_p13n-sc-price__3mJ9Z"

# Text labels that indicate Prime in layouts without the Prime icon.
PRIME_LABEL_PATTERN = r"(?i)^(?:prime|fast delivery)$"

IS_PRIME_FIELD = Field("is_prime", ".a-icon-prime", take="exists")
DISCOUNT_FIELD = Field("discount_percentage", ".a-color-secondary:contains('%')")
BESTSELLER_CATEGORY_FIELD = Field(
    "bestseller_category", ".a-badge-supplementary-text, .p13n-sc-sub-text"
)


def _build_card_fields(
    name: str = NAME_SELECTOR, price: str = PRICE_SELECTOR
) -> list[Field]:
    return [
        Field("product_id", PRODUCT_LINK_SELECTOR, "href", capture=PRODUCT_ID_PATTERN),
        Field("product_name", name),
        Field("discounted_price", price),
        Field("actual_price", ".a-text-price, .a-price[data-a-strike=true]"),
        Field("rating", ".a-icon-alt"),
        Field("review_count", ".a-size-small"),
        Field("card_category", ".zg-item-category, #zg-left-col .zg_selected"),
        Field("image_url", "img", "src"),
        Field("product_link", PRODUCT_LINK_SELECTOR, "href"),
        Field("seller", ".a-size-small:contains('by ')"),
        Field("badge", ".a-badge"),
        IS_PRIME_FIELD,
    ]


# Extraction spec for each page type.
SPECS = {
    "categories": ExtractionSpec(
        "#zg-left-col li",
        [Field("category_name", "a"), Field("category_url", "a", "href")],
    ),
    "bestsellers": ExtractionSpec(
        f"{GRID_CARD_SELECTOR}, {CARD_SELECTOR}",
        [
            *_build_card_fields(
                name=f"{GRID_NAME_SELECTOR}, {NAME_SELECTOR}",
                price=f"{GRID_PRICE_SELECTOR}, {PRICE_SELECTOR}",
            ),
            Field("rank", ".zg-bdg-text, .zg-badge-text"),
            DISCOUNT_FIELD,
            Field("about_product", ".a-row .a-size-small:not([href])"),
            BESTSELLER_CATEGORY_FIELD,
        ],
    ),
    "trends": ExtractionSpec(
        CARD_SELECTOR,
        [
            *_build_card_fields(),
            Field("percent_change", ".zg-percent-change, .p13n-sc-price-change"),
            Field("previous_rank", ".zg-badge-text2"),
            Field("current_rank", ".zg-badge-text"),
        ],
    ),
    "new_releases": ExtractionSpec(
        CARD_SELECTOR,
        [
            *_build_card_fields(),
            Field("rank", ".zg-badge-text"),
            DISCOUNT_FIELD,
            Field("release_date", ".zg-release-date"),
            BESTSELLER_CATEGORY_FIELD,
        ],
    ),
    "product": ExtractionSpec(
        "body",
        [
            Field("product_id", "input[name='ASIN']", "value"),
            Field("product_name", "#productTitle"),
            Field("brand", "#bylineInfo"),
            Field(
                "description",
                "#productDescription p, #feature-bullets .a-list-item",
                take="all",
            ),
            Field(
                "technical_details", "#productDetails_techSpec_section_1 tr", take="all"
            ),
            Field(
                "product_info", "#productDetails_detailBullets_sections1 tr", take="all"
            ),
            Field("dimensions", "tr:contains('Dimensions')"),
            Field("weight", "tr:contains('Weight')"),
            Field("availability", "#availability"),
            Field("shipping_info", "#deliveryMessageMirId"),
            Field("sold_by", "#merchant-info"),
            Field("bestseller_rank", "tr:contains('Best Sellers Rank')"),
            Field("customer_questions", "#askATFLink .a-size-base"),
            Field("warranty", "#warranty-information-row span"),
            Field("variations", ".a-row.a-spacing-micro .a-form-label", take="all"),
            Field(
                "related_products", "#sp_detail .a-carousel-card h2 span", take="all"
            ),
        ],
    ),
    "reviews": ExtractionSpec(
        "#cm_cr-review_list .review",
        [
            Field("review_id", "[data-hook='review']", "id"),
            Field("review_title", "[data-hook='review-title']"),
            Field("review_rating", ".review-rating"),
            Field("review_date", "[data-hook='review-date']"),
            Field("verified_purchase", "[data-hook='avp-badge']", take="exists"),
            Field("reviewer_name", ".a-profile-name"),
            Field("review_text", ".review-text-content span"),
            Field("helpful_votes", "[data-hook='helpful-vote-statement']"),
            Field(
                "review_images",
                "[data-hook='review-image-gallery'] img",
                "src",
                take="all",
            ),
            Field(
                "review_video",
                "[data-hook='review-video-gallery'] video",
                take="exists",
            ),
        ],
    ),
    "search": ExtractionSpec(
        "[data-component-type='s-search-result']",
        [
            Field("product_name", "h2 .a-link-normal"),
            Field("product_id", "[data-asin]", "data-asin"),
            Field("price", ".a-price .a-offscreen"),
            Field("rating", ".a-icon-star-small"),
            Field("review_count", ".a-size-small .a-link-normal"),
            Field("badge", ".a-badge-text"),
            IS_PRIME_FIELD,
            Field(
                "is_sponsored",
                ".a-color-secondary:contains('Sponsored')",
                take="exists",
            ),
            Field("image_url", ".s-image", "src"),
            Field("product_link", "h2 .a-link-normal", "href"),
        ],
    ),
}

# For each page type, the selector of an element whose presence confirms that the page loaded.
PAGE_MARKER_SELECTORS = {
    **{page_type: spec.base for page_type, spec in SPECS.items()},
    "categories": "#zg-left-col",
    "product": "#productTitle",
    "reviews": "#cm_cr-review_list",
}
