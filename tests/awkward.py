"""Generate small test tables from short lists of edge-case values, so ties, nulls and key collisions are common.

All data is synthetic, including the malformed JSON and HTML.
"""

import json
import random
from datetime import datetime

from shelflens.schemas import SCRAPED_FIELDS, SOURCES

RUN_IDS = [1, 1, 2, 2**40]
CATEGORIES = [
    "Books",
    "Books",
    "Books",
    "books",
    "",
    "Toys & Games",
    'a_b, "c"/d',
    " Café\n文",
]
PRODUCT_IDS = ["B000000001", "B000000001", "B000000002", "0000000003", "b000000004"]
LINKS = [
    None,
    "",
    "/",
    "/dp/B000000001",
    "/Desk-lamp/dp/B000000002/ref=x",
    "https://shop.example/dp/0000000003?v=1",
    "/dp/B0000000012",
    "/dp/B000000001/usb3c-kid's-ärm?x=a/b",
    "/x/dp/B000000002/ref=1/12-345-678",
    "dp/",
    "a/b",
]
NAMES = [
    None,
    "",
    " ",
    "Atlas",
    "Atlas of A*B ~ C+D",
    "Unknown Product",
    "12 34\xa056 x",
    "Go 1 2 3",
    " Two  words ",
    "NA",
    "null",
    'He said "hi", \\ then\r\nleft\\',
    "#1 \r pick\t",
]
PRICES = [
    None,
    "",
    "$0.00",
    "$10",
    "$10.00",
    "$9.99",
    "$1,299.99",
    "$5.99 - $9.99",
    "3 offers from $9.99",
    "12,99 €",
    "Smith, J",
    "$.99",
    ",.5",
    "7.",
    "9" * 400 + ".00",
]
COUNTS = [None, "", "0", "7", "7", "1,234", "1.2K", "Smith, J 5", "9" * 22]
RATINGS = [None, "", "4.5 out of 5 stars", "0 out of 5", "4,5", "none", "12"]
STARS = [
    None,
    "",
    "5.0 out of 5 stars",
    "4.0\xa0out of 5",
    " 3 out of 5",
    "2.5 out of 5",
    "2 out of 5",
    "1 out of 50",
    "4,0 out of 5",
    "Rated 5 out of 5",
    "5 Out Of 5",
    "8 out of 10, 4 out of 5",
    "nan out of 5",
]
WORDS = [
    "zeta",
    "Beta",
    "BETA",
    "the",
    "good.",
    "good",
    "très",
    "😀😀😀",
    "😀😀😀😀",
    *(f"word{i}" for i in range(12)),
]
TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 9),
    datetime(2024, 5, 31, 12),
]
LISTS = [None, [], ["one"], ["b", "a", "", "\u200ea\n"]]

BROKEN_JSON = [
    "",
    " ",
    "{}",
    " { } ",
    "[]",
    "null",
    "false",
    "0",
    "-0.0",
    '""',
    "true",
    "12",
    '"text"',
    '{"A": [',
    "{} x",
    "{}{}",
    "{} ]",
    '{}, {"a": 1}',
    "{'A': []}",
    '{"A": [NaN]}',
    '{"A": [1,]}',
    "\ufeff{}",
    '[{"b": 1.50, "a": {"x": [null]}}]',
    '{"A": "[{}]", "B": ["{}", {}]}',
    '["{}"]',
    '{"": [{"": ""}]}',
    '{"A": [], "B": [{"a": 1}]}',
    json.dumps([{"long": "😀" * 101, "exact": "é" * 100}]),
]
CARD_TEMPLATE = """<li class="{layout} x"><span class=zg-badge-text>#1</span><a href="{link}"><img alt="a > b" src=i.jpg>
<SPAN class='p13n-sc-truncate'>{name}</SPAN></a><span class="p13n-sc-price">{price}</span>{more}"""
CARD_EXTRAS = [
    "",
    '<i class="a-icon-prime"></i>',
    '<b class="a-badge">Top &amp; new</b>',
    '<span class="a-icon-alt">4.5 out of 5</span><div class="a-row"><a class="a-size-small">by&nbsp;Ann</a></div>',
]
OTHER_PAGES = {
    "categories": [
        '<div id="zg-left-col"><ul><li><a href="/a?x=1&amp;y">Old Books</a><li><a>No link</a><li><a href=""> </a></ul>',
        '<div id="zg-left-col">' + '<li><a href="/g">Garden</a>' * 5,
        '<div id="zg-left-col"><li>Nothing',
    ],
    "product": [
        '<input name=ASIN value=""><h1 id=productTitle> Atlas </h1><div id=productDescription><p>One<p>Two</div>',
        '<span id="productTitle"></span><table id=productDetails_techSpec_section_1><tr><th>Weight</th><td>1 kg',
    ],
    "reviews": [
        '<div id="cm_cr-review_list"></div>',
        '<div id="cm_cr-review_list"><div class="review" data-hook="review" id="R1"><i class="review-rating">5 out of 5'
        '</i><div data-hook="review-image-gallery"><img><img src="a"></div></div><div class="review">'
        '<div class="review-text-content"><span>Really good and cut <b',
    ],
    "search": [
        '<div data-component-type="s-search-result" data-asin=""><h2><a class="a-link-normal" href="/x">Rival</a></h2>'
        '<span class="a-price"><span class="a-offscreen">$5.00</span></span></div>'
        * 12,
        '<div data-component-type="s-search-result"><span class="a-color-secondary">Sponsored</span></div>',
    ],
}


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_scraped_rows(n: int, **choices: list) -> list[dict]:
        choices = {
            "run_id": RUN_IDS,
            "category": CATEGORIES,
            "list_pos": range(6),
            "scraped_at": TIMESTAMPS,
            **choices,
        }
        ids = rng.sample(range(-50, 10 * n), n)
        rows = [
            {"record_id": i, **{name: pick(values) for name, values in choices.items()}}
            for i in ids
        ]
        return rows + rng.choices(rows, k=n // 5) + rows[:1] * (n // 5)

    card_choices = {
        **dict.fromkeys(SCRAPED_FIELDS, [None, None, "", "\xa0", "x"]),
        "product_id": [None, "", *PRODUCT_IDS, *LINKS],
        "product_link": LINKS,
        "product_name": NAMES,
        "discounted_price": PRICES,
        "actual_price": PRICES,
        "rating": RATINGS,
        "review_count": COUNTS,
        "seller": [
            None,
            "",
            "by ",
            "by Ann",
            " by\xa0Ann\n",
            "by Bo &\nCo",
            "nearby shop",
        ],
        "previous_rank": [None, "was #3", "was #1,200", "was unranked"],
        "current_rank": [None, "", "#1", "#3"],
        "percent_change": [None, "-35%", "1,200%"],
        "is_prime": [None, True, False],
    }
    texts = [
        None,
        "",
        " \t",
        *(
            pick(" \xa0\n").join(rng.choices(WORDS, k=rng.randint(1, 9)))
            for _ in range(60)
        ),
    ]
    return {
        "raw_listings": generate_scraped_rows(
            900,
            data_source=["bestsellers", *SOURCES],
            category_pos=range(3),
            **card_choices,
        ),
        "reviews": generate_scraped_rows(
            400,
            product_id=PRODUCT_IDS,
            review_id=[None, "", *(f"R{i}" for i in range(25))],
            review_title=NAMES,
            review_rating=STARS,
            review_text=texts,
            review_images=LISTS,
            verified_purchase=card_choices["is_prime"],
        ),
        "search_results": generate_scraped_rows(
            700,
            anchor_id=PRODUCT_IDS,
            product_id=[None, *PRODUCT_IDS],
            product_name=NAMES,
            price=PRICES,
            is_prime=card_choices["is_prime"],
            is_sponsored=card_choices["is_prime"],
        ),
        "product_details": generate_scraped_rows(
            120,
            product_url=[
                f"https://shop.example{link}" if link[0] == "/" else link
                for link in LINKS
                if link
            ],
            product_id=[None, "", "X"],
            description=LISTS,
            related_products=LISTS,
        ),
        "listing_archive": _generate_archive(rng),
        "feed_files": _generate_feed_files(rng, card_choices),
        "stored_pages": _generate_pages(rng),
        "pages": [
            {"html": html}
            for html in (
                None,
                "",
                "<nav><li><a href='/12'>x<li>y</nav><article><p>a<p><h1>b",
            )
        ],
        "categories": [
            {
                "nav_pos": -i,
                "category_name": name,
                "category_url": f"/{i}",
                "is_fallback": "oo" not in name,
            }
            for i, name in enumerate(CATEGORIES)
        ],
    }


def _generate_archive(rng: random.Random) -> list[dict]:
    pick, rows_by_key = rng.choice, {}
    overrides = {
        "No prices": {"price": None},
        "One price": {"price": 0.1},
        "Free": {"price": 0.0},
        "No reviews": {"review_count_value": None},
        "One rating": {"rating_value": 4.1},
    }
    for i in range(900):
        row = {
            "listing_id": i * 7919 % 1000,
            "run_id": pick([*RUN_IDS, 5, 6]),
            "data_source": pick(SOURCES),
            "category": pick([*CATEGORIES, *overrides]) if i > 3 else "Tiny",
            "clean_product_id": pick([*PRODUCT_IDS, *(f"P{n}" for n in range(i % 40))]),
            "category_pos": rng.randrange(3),
            "list_pos": rng.randrange(6),
            "product_name": pick(NAMES[2:]),
            "price": pick(
                [
                    None,
                    0.0,
                    9.99,
                    10.0,
                    10.0,
                    10.001,
                    round(rng.lognormvariate(3, 1.5), 2),
                ]
            ),
            "original_price": pick([None, 1e-7, 12345678.9]),
            "rating_value": pick([None, 0.0, 1.0, 1.5, 3.3, 4.5, 4.5, 5.0, 7.0]),
            "review_count_value": pick(
                [None, 0, 10, 11, 100, 1000, 10_000, rng.randrange(50_000)]
            ),
            "is_prime": pick([None, True, False]),
            "processed_at": pick(TIMESTAMPS),
        }
        key = tuple(
            row[name]
            for name in ("run_id", "data_source", "category", "clean_product_id")
        )
        rows_by_key[key] = row | overrides.get(row["category"], {})
    return list(rows_by_key.values())


def _generate_feed_files(
    rng: random.Random, card_choices: dict[str, list]
) -> list[dict]:
    choices = {
        **card_choices,
        "category": ["Printed"],
        **dict.fromkeys((f"extra{i}" for i in range(9)), [1]),
    }

    def generate_element():
        keys = rng.sample(sorted(choices), rng.randint(12, len(choices)))
        record = {
            key: rng.choice([*choices[key] * 4, 4.5, True, "true", ["x"], {"a": "b"}])
            for key in keys
        }
        return rng.choice(
            [record] * 12 + [None, 3, "text", [record], json.dumps(record)]
        )

    def generate_feed() -> str:
        payloads = (
            [generate_element() for _ in range(rng.randrange(25))],
            {"raw_text": "t"},
            [],
            None,
        )
        document = {
            category: rng.choices(payloads, [6, 1, 1, 1])[0]
            for category in rng.sample(CATEGORIES, 4)
        }
        return json.dumps(
            document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    files = [
        (f"{SOURCES[i % 3]}.json", text)
        for i, text in enumerate([*(generate_feed() for _ in range(12)), *BROKEN_JSON])
    ]
    files += [
        (name, generate_feed())
        for name in ("notes.json", "_Bestsellers.json", "a b+c%20/é:.json.gz")
    ] + [("x.json", "")]
    return [
        {
            "run_id": i // 3,
            "file_name": name,
            "file_text": text,
            "landed_at": rng.choice(TIMESTAMPS),
        }
        for i, (name, text) in enumerate(files)
    ]


def _generate_pages(rng: random.Random) -> list[dict]:
    pick = rng.choice

    def generate_list_page() -> str:
        layout = pick(
            [
                "zg-item",
                "a-carousel-card",
                "p13n-sc-uncoverable-faceout",
                "zg-item-cell",
            ]
        )
        cards = (
            CARD_TEMPLATE.format(
                layout=layout,
                link=pick(LINKS[1:]),
                name=pick(NAMES[1:]),
                price=pick(PRICES[1:]),
                more=pick(CARD_EXTRAS),
            )
            for _ in range(rng.randrange(12))
        )
        return f"<ol>{''.join(cards)}</ol>"

    pages = []
    for _ in range(150):
        page_type = pick([*SOURCES, *OTHER_PAGES])
        page_html = (
            generate_list_page()
            if page_type in SOURCES
            else pick(OTHER_PAGES[page_type])
        )
        pages.append(
            {
                "run_id": pick(RUN_IDS),
                "page_type": page_type,
                "category": pick([None, *CATEGORIES[:5]]),
                "anchor_id": pick([None, *PRODUCT_IDS[:3]]),
                "url": pick(["/dp/B000000002", "https://shop.example/list"]),
                "fetched_at": pick(TIMESTAMPS[:2]),
                "html": pick(
                    [
                        None,
                        "",
                        f"<!-- {page_html} --><script>{page_html}</script>",
                        *[page_html] * 7,
                    ]
                ),
            }
        )
    return [
        *pages,
        {"run_id": 99, "page_type": "categories", "category": None, "html": None},
    ]
