"""Detect product cards on a page from its DOM structure alone. Runs on executors."""

import re
from collections import defaultdict
from collections.abc import Iterator

from shelflens.extraction.markup import Element, Page

ITEM_TAGS = {"article", "li", "tr"}
SIDE_TAGS = {"aside", "nav"}
STRUCK_TAGS = {"del", "s", "strike"}
STRUCK_MARKUP = re.compile("strike|line-through|text-price")


def _iter_ancestors(
    element: Element, stop_at: Element | None = None
) -> Iterator[Element]:
    while element is not stop_at:
        yield element
        element = element.parent


def _is_strikethrough(phrase: Element, card: Element) -> bool:
    tags = (element.tag for element in _iter_ancestors(phrase, card))
    return any(
        tag.name in STRUCK_TAGS or STRUCK_MARKUP.search(str(tag.attributes))
        for tag in tags
    )


def _iter_phrase_elements(page: Page, card: Element) -> Iterator[Element]:
    """Yield the outermost elements that directly contain text, so that inline markup doesn't split a name."""
    stack = [card]
    while stack:
        element = stack.pop()
        children, index = [], element.index + 1
        while index < element.end:
            children.append(page.elements[index])
            index = children[-1].end
        bounds = [
            element.text_start,
            *(pos for c in children for pos in (c.text_start, c.text_end)),
            element.text_end,
        ]
        if element is not card and any(
            "".join(page.pieces[a:b]).strip() for a, b in zip(bounds[::2], bounds[1::2])
        ):
            yield element
        else:
            stack += reversed(children)


def find_cards(id_pattern: str, html: str) -> list[list[list[str]]]:
    """Return each card's product link, image URLs, class names, phrases and per-phrase strikethrough flags.

    A card is the list item enclosing a product link or, if there is none, the outermost ancestor that links to no
    other product. Links in sidebars and navigation, such as recently viewed products, are ignored.
    """
    page = Page(html)
    link_matches = (
        (link, re.search(id_pattern, link.tag.attributes["href"]))
        for link in page.named["[href]"]
    )
    product_id_by_link = {
        link: match[1]
        for link, match in link_matches
        if match
        and SIDE_TAGS.isdisjoint(element.tag.name for element in _iter_ancestors(link))
    }
    ids_by_element = defaultdict(set)
    for element, product_id in product_id_by_link.items():
        while (
            element
            and len(ids_by_element[element]) < 2
            and product_id not in ids_by_element[element]
        ):
            ids_by_element[element].add(product_id)
            element = element.parent
    link_by_card = {}
    for link in product_id_by_link:
        card = link
        while (
            card.tag.name not in ITEM_TAGS
            and card.parent
            and len(ids_by_element[card.parent]) == 1
        ):
            card = card.parent
        link_by_card.setdefault(card, link)
    records = []
    for card, link in link_by_card.items():
        subtree = page.elements[card.index : card.end]
        images = [
            element.tag.attributes.get("src")
            for element in subtree
            if element.tag.name == "img"
        ]
        classes = [element.tag.attributes.get("class", "") for element in subtree]
        phrases = list(_iter_phrase_elements(page, card)) or [card]
        strike_flags = [
            "struck" if _is_strikethrough(phrase, card) else "" for phrase in phrases
        ]
        records.append(
            [
                [link.tag.attributes["href"]],
                images,
                classes,
                list(map(page.text, phrases)),
                strike_flags,
            ]
        )
    return records
