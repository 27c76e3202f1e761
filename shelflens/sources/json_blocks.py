"""Scan and parse a single block of a JSON file in a task; `shelflens.sources.json_files` combines the results.

The outer ``levels`` of containers are traversed, and the values in them are a document's *entries*. A comma in one of
those containers is a *split point*. It terminates everything before it at the same or a deeper level, so parsing can
resume there given only the brackets and keys that are still open and the comma count at each level.
"""

import json
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelflens.session import register_pickle_by_value

WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
COLON_PATTERN = re.compile(r"[ \t\r\n]*:[ \t\r\n]*")
NON_EMPTY_CONTAINER_PATTERN = re.compile(r"\{[ \t\r\n]*+(?!})|\[[ \t\r\n]*+(?!])")
CLOSING_BRACKETS = {"{": "}", "[": "]"}
QUOTE, COMMA = b'",'
IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"{}[],'))
DEPTH_DELTA = np.isin(np.arange(256), list(b"{[")).astype(np.int8) - np.isin(
    np.arange(256), list(b"}]")
)
MAX_INTEGER_LENGTH = len(str(-(2**63)))
# Keyed by decoder error message. Each pattern matches the remaining text if the input is only truncated mid-token.
TRUNCATED_TOKEN_PATTERNS = {
    "Unterminated string starting at": re.compile(r"(?s).*"),
    "Invalid \\uXXXX escape": re.compile(r"u[0-9a-fA-F]{0,4}"),
    "Expecting value": re.compile(r"|-|t|tr|tru|f|fa|fal|fals|n|nu|nul"),
}
TRUNCATED_NUMBER_PATTERN = re.compile(r"|(?<=[0-9])(\.|[eE][+-]?)")


class Entry(NamedTuple):
    """A value in the outer containers. ``shape`` is its enclosing opening brackets followed by its first character."""

    shape: str
    places: tuple[int, ...]
    keys: tuple[str | None, ...]
    value: object
    text: str


def compute_block_stats(block: bytes) -> tuple[int, int, int]:
    """Return a block's unescaped quote count, and its net depth change if it starts outside or inside a string."""
    _, chars = _find_structural_chars(block)
    odd_quote_parity = np.cumsum(chars == QUOTE) % 2 == 1
    depth_deltas = DEPTH_DELTA[chars]
    return (
        np.count_nonzero(chars == QUOTE),
        depth_deltas[~odd_quote_parity].sum(),
        depth_deltas[odd_quote_parity].sum(),
    )


def compute_boundary_state(
    block: bytes, in_string: bool, depth: int, levels: int
) -> tuple[int | None, int, list, list]:
    """Compute the parser state that a block passes on to later blocks, given its starting state.

    Returns the offset of the last split point, the lowest level with a split point, each level's comma count since the
    last split point at a lower level, and the level and bytes of each segment that no split point has terminated.
    """
    offsets, chars = _find_structural_chars(block)
    is_structural = (np.cumsum(chars == QUOTE) % 2 == in_string) & (chars != QUOTE)
    bounds = np.r_[0, offsets[is_structural] + 1, len(block)]
    chars = np.r_[chars[is_structural], 0]
    depths = depth + np.cumsum(DEPTH_DELTA[chars]) - DEPTH_DELTA[chars]
    level = depths.clip(0, levels)
    is_split = (chars == COMMA) & (depths <= levels)
    suffix_min_level = np.minimum.accumulate(
        np.where(is_split, level, levels + 1)[::-1]
    )[::-1]
    comma_counts = np.bincount(
        level[is_split & (level == suffix_min_level)], minlength=levels + 1
    )
    open_level = np.where(level < suffix_min_level, level, -1)
    spans = pairwise(np.flatnonzero(np.diff(open_level, prepend=-2, append=-2)))
    open_segments = [
        (open_level[start], block[bounds[start] : bounds[end]])
        for start, end in spans
        if open_level[start] >= 0
    ]
    last_split = bounds[1:][is_split][-1] - 1 if is_split.any() else None
    return last_split, suffix_min_level[0], comma_counts.tolist(), open_segments


def iter_entries(
    text: str, levels: int, start_indices: Sequence[int] = (), is_final: bool = True
) -> Iterator[Entry]:
    """Yield a document's entries, including empty containers. Raises ValueError on anything that isn't strict JSON.

    ``text`` may omit the leading members of its first containers; ``start_indices`` gives how many at each level.
    If ``is_final`` is false, ``text`` ends just before a split point rather than at the end of the document.
    """

    def raise_decode_error(description: str) -> None:
        raise json.JSONDecodeError(f"{description} isn't JSON", text, pos)

    decode = json.JSONDecoder(
        parse_int=_parse_integer, parse_constant=raise_decode_error
    ).raw_decode
    brackets, indices, keys, start_indices, pos = (
        "",
        [],
        [],
        list(start_indices),
        WHITESPACE_PATTERN.match(text).end(),
    )
    while True:
        if len(brackets) < levels and (
            container_match := NON_EMPTY_CONTAINER_PATTERN.match(text, pos)
        ):
            brackets, pos = brackets + text[pos], container_match.end()
            indices.append(start_indices.pop(0) if start_indices else 0)
            keys.append(None)
        else:
            if any(start_indices):
                pos = WHITESPACE_PATTERN.match(text, pos + 1).end()
                raise_decode_error("A comma before a closing bracket")
            value, end = decode(text, pos)
            yield Entry(
                brackets + text[pos], tuple(indices), tuple(keys), value, text[pos:end]
            )
            pos = WHITESPACE_PATTERN.match(text, end).end()
            while brackets and text.startswith(CLOSING_BRACKETS[brackets[-1]], pos):
                brackets, pos = (
                    brackets[:-1],
                    WHITESPACE_PATTERN.match(text, pos + 1).end(),
                )
                del indices[-1], keys[-1]
            if pos == len(text) and bool(brackets) != is_final:
                return
            if not brackets or not text.startswith(",", pos):
                raise_decode_error("Text after a value")
            indices[-1], pos = (
                indices[-1] + 1,
                WHITESPACE_PATTERN.match(text, pos + 1).end(),
            )
        if brackets[-1] == "{":
            keys[-1], pos = (
                decode(text, pos)
                if text.startswith('"', pos)
                else raise_decode_error("A member without a key")
            )
            pos = (
                COLON_PATTERN.match(text, pos)
                or raise_decode_error("A key without a colon")
            ).end()


def parse_until_error(
    data: bytes, levels: int, start_indices: Sequence[int] = (), is_final: bool = True
) -> tuple[list[Entry], int | None]:
    """Return the entries `iter_entries` yields before the first error, and the error's byte offset (None if valid).

    For truncated input the offset is the end of the data. The same applies to unclosed input nested too deep to decode.
    """
    try:
        text, error_offset = data.decode(), None
    except UnicodeDecodeError as error:
        text = data[: error.start].decode()
        error_offset = (
            len(data) if error.reason == "unexpected end of data" else error.start
        )
    entries = []
    try:
        entries.extend(iter_entries(text, levels, start_indices, is_final))
        return entries, error_offset
    except json.JSONDecodeError as error:
        if not TRUNCATED_TOKEN_PATTERNS.get(
            error.msg, TRUNCATED_NUMBER_PATTERN
        ).fullmatch(text, error.pos):
            return entries, len(text[: error.pos].encode())
    except RecursionError:
        if error_offset is None and not (is_final and compute_block_stats(data)[1]):
            raise
    return entries, len(data) if error_offset is None else error_offset


def _find_structural_chars(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte values of brackets, commas and unescaped quotes. Blocks never end mid-escape."""
    data = np.frombuffer(block.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    offsets = np.flatnonzero(IS_STRUCTURAL_CHAR[data])
    return offsets, data[offsets]


def _parse_integer(digits: str) -> int | float:
    return int(digits) if len(digits) <= MAX_INTEGER_LENGTH else float(digits)


register_pickle_by_value(sys.modules[__name__])
