"""Brute-force Python reference implementations of the jobs that can't be expressed in SQL."""

import json
import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np

from shelflens.schemas import SCRAPED_FIELDS, SOURCES

INVALID_JSON = object()


def load_json(text):
    """Parse a JSON string, returning INVALID_JSON if it is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def is_feed(file):
    return file["file_name"] in [f"{source}.json" for source in SOURCES]


def parse_feed_records(files):
    for file in filter(is_feed, files):
        feed = load_json(file["file_text"])
        for category_pos, (category, elements) in enumerate(
            feed.items() if isinstance(feed, dict) else ()
        ):
            for list_pos, record in enumerate(
                elements if isinstance(elements, list) else ()
            ):
                if isinstance(record, dict):
                    fields = {
                        name: record.get(name.removeprefix("card_"))
                        for name in SCRAPED_FIELDS
                    }
                    yield {
                        "file_id": file["file_id"],
                        "run_id": file["run_id"],
                        "data_source": file["file_name"].removesuffix(".json"),
                        "category": category,
                        "category_pos": category_pos,
                        "list_pos": list_pos,
                        "n_keys": len(record),
                        **{
                            k: (
                                v
                                if isinstance(v, bool if k == "is_prime" else str)
                                else None
                            )
                            for k, v in fields.items()
                        },
                    }


def number(text, pattern=r"[0-9,]+\.?[0-9]*", dtype=float):
    match = re.search(pattern, text or "")
    if not match or not re.search("[0-9]", match[0]):
        return None
    value = dtype(match[0].replace(",", ""))
    return value if value < (2**63 if dtype is int else float("inf")) else None


def select_survivor_index(sizes, margin=1):
    """Return the index of the record that survives deduplication, given the record sizes in its group."""
    survivor_index = 0
    for i, size in enumerate(sizes):
        if size > sizes[survivor_index] + margin:
            survivor_index = i
    return survivor_index


def clean_records(records, *list_keys):
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: record["list_pos"]):
        raw_id = (
            record["product_link"]
            if record["product_id"] is None
            else record["product_id"]
        )
        if (
            raw_id
            and record["product_name"]
            and not re.match(r"([0-9]+\s+){2}[0-9]", record["product_name"])
        ):
            candidate_ids = [
                *re.findall(r"/dp/([A-Z0-9]{10})(?=[/?]|\Z)", raw_id),
                raw_id,
            ]
            groups[*(record[key] for key in list_keys), candidate_ids[0]].append(record)
    for key, group in groups.items():
        survivor = group[select_survivor_index([record["n_keys"] for record in group])]
        price = number(survivor["discounted_price"])
        original = number(survivor["actual_price"])
        discount = (
            round((original - price) / original * 100 * 100) / 100
            if original and price is not None
            else None
        )
        yield {
            **dict(zip((*list_keys, "clean_product_id"), key)),
            **{
                name: survivor[name]
                for name in ("run_id", "data_source", "category", "product_name")
            },
            "list_pos": group[0]["list_pos"],
            "price": price,
            "original_price": original,
            "discount_percent": discount,
            "rating_value": number(survivor["rating"], r"[0-9]+(\.[0-9]+)?"),
            "review_count_value": number(survivor["review_count"], "[0-9,]+", int),
            "percent_change_value": (
                number(survivor["percent_change"])
                if survivor["data_source"] == "trends"
                else None
            ),
            "is_prime": bool(survivor["is_prime"]),
        }


def build_feed_listings(files):
    return list(clean_records(parse_feed_records(files), "file_id", "category_pos"))


def landing_summary(files):
    daily_listings = defaultdict(list)
    for file in files:
        for listing in build_feed_listings([file]):
            daily_listings[file["landed_at"].date(), listing["data_source"]].append(
                listing
            )

    def summarize(date, source, listings):
        prices = [
            listing["price"] for listing in listings if listing["price"] is not None
        ]
        return {
            "landing_date": date,
            "data_source": source,
            "file_count": len({listing["file_id"] for listing in listings}),
            "listing_count": len(listings),
            "unique_products": len(
                {listing["clean_product_id"] for listing in listings}
            ),
            "avg_price": sum(prices) / len(prices) if prices else None,
        }

    return [summarize(*key, listings) for key, listings in daily_listings.items()]


def ledger(files):
    def get_status(file):
        if not is_feed(file):
            return "ignored"
        return (
            "cleaned" if isinstance(load_json(file["file_text"]), dict) else "rejected"
        )

    return [
        {
            **{name: file[name] for name in ("file_id", "run_id", "file_name")},
            "status": get_status(file),
            "record_count": len(list(parse_feed_records([file]))),
            "listing_count": len(build_feed_listings([file])),
        }
        for file in files
    ]


def profile_file(file):
    value = load_json(file["file_text"])
    status = "invalid" if value is INVALID_JSON else "ok" if value else "empty"
    shape = (
        {dict: "object", list: "array"}.get(type(value), "scalar")
        if status == "ok"
        else None
    )
    first_value = next(iter(value.values())) if shape == "object" else None
    return {
        **{name: file[name] for name in ("file_id", "run_id", "file_name")},
        "status": status,
        "shape": shape,
        "key_count": len(value) if shape == "object" else None,
        "top_keys": list(value) if shape == "object" else None,
        "first_list_length": (
            len(first_value) if isinstance(first_value, list) and first_value else None
        ),
        "item_count": len(value) if shape == "array" else None,
    }


class Node:
    def __init__(self, tag, attributes, ancestors):
        self.tag = tag
        self.attributes = attributes
        self.ancestors = ancestors
        self.raw_text, self.descendants = "", []

    @property
    def text(self):
        return " ".join(self.raw_text.split())

    def _fits(self, compound):
        predicates = {
            r":contains\('(.*)'\)": lambda text: text in self.text,
            r":not\(\[(.*)\]\)": lambda name: name not in self.attributes,
            r"\[([\w-]+)\*='(.*)'\]": lambda name, substring: substring
            in self.attributes.get(name, ""),
            r"\[([\w-]+)='?([^']*)'?\]": lambda name, value: self.attributes.get(name)
            == value,
            r"\[([\w-]+)\]": lambda name: name in self.attributes,
            r"#([\w-]+)": lambda name: self.attributes.get("id") == name,
            r"\.([\w-]+)": lambda name: name
            in self.attributes.get("class", "").split(),
            r"(\w+)": lambda tag: self.tag == tag,
        }
        for pattern, predicate in predicates.items():
            if not all(
                predicate(*match.groups()) for match in re.finditer(pattern, compound)
            ):
                return False
            compound = re.sub(pattern, "", compound)
        return True

    def matches(self, selector):
        for chain in selector.split(", "):
            *outer, subject = re.findall(r"(?:'[^']*'|\S)+", chain)
            ancestors = iter(self.ancestors)
            if self._fits(subject) and all(
                any(node._fits(compound) for node in ancestors) for compound in outer
            ):
                return True
        return False


class TreeBuilder(HTMLParser):
    """Build a DOM tree with the standard library's tokeniser, applying only the rules the test pages need."""

    def __init__(self, html):
        super().__init__()
        self.nodes = [Node("body", {}, [])]
        self.open, self.unclosed = self.nodes[:], []
        self.feed(re.sub(r"""</?[A-Za-z!](?:[^>"]|"[^"]*(?:"|\Z))*+\Z""", "", html))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag == "li" and [n.tag for n in self.open if n.tag in ("li", "ul", "ol")][
            -1:
        ] == ["li"]:
            self.handle_endtag("li")
        if tag in ("p", "div", "h1", "footer", "ul", "table"):
            self.handle_endtag("p")
        elif tag not in ("li", "article"):
            self._reopen()
        self._add(tag, {name: value or "" for name, value in attrs})

    def _reopen(self):
        while self.unclosed:
            node = self.unclosed.pop()
            self._add(node.tag, node.attributes)

    def _add(self, tag, attributes):
        node = Node(tag, attributes, self.open[:])
        self.nodes.append(node)
        for ancestor in self.open:
            ancestor.descendants.append(node)
        if tag not in ("img", "br", "meta", "input"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if tag in [node.tag for node in self.open[1:]]:
            while (node := self.open.pop()).tag != tag:
                if node.tag in ("a", "b", "i"):
                    self.unclosed.append(node)

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self._reopen()
            for node in self.open:
                node.raw_text += data


def extract(html, spec):
    nodes = TreeBuilder(html).nodes if html is not None else []
    for list_pos, base in enumerate(node for node in nodes if node.matches(spec.base)):
        record = {"list_pos": list_pos}
        for field in spec.fields:
            found = [node for node in base.descendants if node.matches(field.selector)]
            found = found or [base] * base.matches(field.selector)
            values = [
                node.attributes.get(field.attribute) if field.attribute else node.text
                for node in found
            ]
            if field.capture:
                values = [
                    (re.findall(field.capture, value or "") or [None])[0]
                    for value in values
                ]
            options = {
                "exists": bool(found),
                "all": [v for v in values if v is not None],
                "first": [*values, None][0],
            }
            record[field.name] = options[field.take]
        yield record


def compute_min_sse(values, max_k):
    """Return the minimum k-means sum of squared errors for k = 1 to ``max_k``, evaluating every split point."""
    points, weights = np.unique(values, return_counts=True)
    cost = np.full((len(points) + 1, len(points) + 1), np.inf)
    for start, origin in enumerate(points):
        x, w = points[start:] - origin, weights[start:]
        cost[start, start + 1 :] = np.cumsum(w * x * x) - np.cumsum(
            w * x
        ) ** 2 / np.cumsum(w)
    min_cost, sse_by_k = cost[0], {}
    for k in range(1, max_k + 1):
        sse_by_k[k] = min_cost[-1]
        min_cost = (min_cost[:, None] + cost).min(axis=0)
    return sse_by_k


def assign_nearest_centres(values, centres):
    return np.abs(np.subtract.outer(values, centres)).argmin(axis=1)


def silhouette(values, centres):
    """Compute the mean silhouette score from all pairwise distances."""
    values = np.asarray(values)
    labels = assign_nearest_centres(values, centres)
    sizes = np.bincount(labels)
    total = 0.0
    for value, first_index, count in zip(
        *np.unique(values, return_index=True, return_counts=True)
    ):
        cluster = labels[first_index]
        distances = np.bincount(labels, np.abs(values - value))
        if sizes[cluster] > 1:
            a = distances[cluster] / (sizes[cluster] - 1)
            b = np.delete(distances / sizes, cluster).min()
            total += count * (b - a) / max(a, b)
    return total / len(values)
