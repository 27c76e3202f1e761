"""Extract a spec's records from a single HTML page. Runs on the executors.

Supported selectors: ``tag``, ``.class``, ``#id``, ``[a]``, ``[a=v]``, ``[a*=v]``, ``:not([a])`` and
``:contains('text')``, combined with spaces (descendant combinator) and commas (selector list).
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from operator import attrgetter
from typing import NamedTuple

from shelflens.extraction.markup import Element, Page

PART = re.compile(
    r"""(?P<either>\s*,\s*) | (?P<inside>\s+)
      | (?<![^\s,])(?P<tag>[A-Za-z][\w-]*) | (?P<class>\.[\w-]+) | \#(?P<id>[\w-]+)
      | \[(?P<attribute>[\w-]+)(?:(?P<operator>\*?=)(?P<value>'[^']*'|"[^"]*"|[\w-]+))?\]
      | :not\(\[(?P<without>[\w-]+)\]\)
      | :contains\((?P<text>'[^']*'|"[^"]*")\)""",
    re.VERBOSE,
)


class SelectorStep(NamedTuple):
    """A compound selector: an element must be indexed under all ``names`` and satisfy all predicates in ``tests``."""

    names: list[str]
    tests: list[Callable[[Page, Element], bool]]


Selector = list[list[SelectorStep]]


def _unquote(text: str) -> str:
    return text[1:-1] if text[0] in "'\"" else text


def _add_condition(step: SelectorStep, part: re.Match) -> None:
    if part["tag"] or part["class"]:
        step.names.append(part["class"] or part["tag"].lower())
    elif part["without"]:
        excluded_attribute = part["without"].lower()
        step.tests.append(
            lambda _, element: excluded_attribute not in element.tag.attributes
        )
    elif part["text"]:
        text = _unquote(part["text"])
        step.tests.append(lambda page, element: text in page.text(element))
    else:
        name = (part["attribute"] or "id").lower()
        value = part["id"] or (part["value"] and _unquote(part["value"]))
        step.names.append(f"[{name}]")
        if part["operator"] == "*=":
            step.tests.append(
                lambda _, element: value != "" and value in element.tag.attributes[name]
            )
        elif value is not None:
            step.tests.append(lambda _, element: value == element.tag.attributes[name])


def compile_selector(css: str) -> Selector:
    """Compile a CSS selector, raising ValueError for unsupported syntax."""
    text = css.strip()
    position = 0
    chains = [[SelectorStep([], [])]]
    while part := PART.match(text, position):
        position = part.end()
        if part["either"]:
            chains.append([SelectorStep([], [])])
        elif part["inside"]:
            chains[-1].append(SelectorStep([], []))
        else:
            _add_condition(chains[-1][-1], part)
    if position < len(text) or not all(any(step) for chain in chains for step in chain):
        raise ValueError(f"Unsupported selector {css!r}")
    return chains


def _filter_descendants(
    elements: list[Element], ancestors: list[Element]
) -> list[Element]:
    """Return the elements that descend from any of the ancestors. Both lists must be in document order."""
    descendants = []
    max_end = 0
    ancestor_stack = ancestors[::-1]
    for element in elements:
        while ancestor_stack and ancestor_stack[-1].index < element.index:
            max_end = max(max_end, ancestor_stack.pop().end)
        if element.index < max_end:
            descendants.append(element)
    return descendants


def _match_selector_chain(page: Page, chain: list[SelectorStep]) -> list[Element]:
    ancestors = None
    for names, predicates in chain:
        elements = page.named.get(names[0]) if names else page.elements
        if not elements:
            return []
        for name in names[1:]:
            elements = [element for element in elements if name in element.tag.keys]
        if ancestors is not None:
            elements = _filter_descendants(elements, ancestors)
        for predicate in predicates:
            elements = [element for element in elements if predicate(page, element)]
        ancestors = elements
    return ancestors


def select(page: Page, selector: Selector) -> list[Element]:
    """Return all elements that match the selector, in document order."""
    if len(selector) == 1:
        return _match_selector_chain(page, selector[0])
    return sorted(
        {
            element
            for chain in selector
            for element in _match_selector_chain(page, chain)
        },
        key=attrgetter("index"),
    )


class FieldLookup(NamedTuple):
    """A field lookup: reads ``attribute`` (or the text if unset) from the first match, or all matches if ``every``."""

    selector: Selector
    attribute: str | None
    every: bool


def find_records(
    base: Selector, lookups: Sequence[FieldLookup], html: str
) -> list[list[list[str | None]]]:
    """Return the values of the matching descendants for each ``base`` element and lookup.

    If no descendant matches but the ``base`` element does, its own value is used.
    """
    page = Page(html)
    roots = select(page, base)
    records = [[] for _ in roots]
    for selector, attribute, match_all in lookups if roots else ():
        matches = select(page, selector)
        indexes = [match.index for match in matches]
        for root, record in zip(roots, records):
            start = bisect_right(indexes, root.index)
            if start < len(indexes) and indexes[start] < root.end:
                selected = matches[
                    start : bisect_left(indexes, root.end) if match_all else start + 1
                ]
            else:
                selected = [root] if start and matches[start - 1] is root else []
            record.append(
                [
                    (
                        match.tag.attributes.get(attribute)
                        if attribute
                        else page.text(match)
                    )
                    for match in selected
                ]
            )
    return records
