"""Parse an HTML page into a flat list of elements. Runs on executors.

The parser follows the HTML standard's rules for the cases common in real pages: omitted end tags, void and raw-text
elements, unclosed and misnested formatting elements, misplaced content between table rows, and truncated input.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from html.entities import html5

# Element categories from the HTML standard's tree construction rules.
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN = {"script", "style"}
TEXT_ONLY = set("iframe noembed noframes textarea title xmp".split())
FRAME = set("html head body".split())
HEAD = set("html head base link meta title".split())
FORMATTING = set("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CELLS = {"td", "th"}
ROW_GROUPS = {"caption", "colgroup", "tbody", "tfoot", "thead"}
TABLE_PARTS = CELLS | ROW_GROUPS | {"tr"}
TABLE_FRAME = {"table", "tbody", "tfoot", "thead", "tr"}
ALLOWED_IN_TABLE_FRAME = TABLE_PARTS | {"col"}
SCOPE = CELLS | set("applet caption html marquee object table".split())
FRESH_FORMATTING = SCOPE - {"html", "table"}
BLOCKS = HEADINGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
STRUCTURE = BLOCKS | SCOPE | TABLE_PARTS | {"body", "button", "select"}
LIST_ITEM_SCOPE = STRUCTURE - {"address", "div", "p"}

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_ENDS = {
    "li": ({"li"}, LIST_ITEM_SCOPE),
    "tr": ({"tr"}, {"table"}),
    "table": ({"table"}, FRESH_FORMATTING),
    "option": ({"option"}, STRUCTURE),
    "button": ({"button"}, SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, LIST_ITEM_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS, {"table"})),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS, {"table"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, STRUCTURE)),
}
# Maps an end tag to the scope boundaries that stop the search for its open element.
END_LIMITS = {
    **dict.fromkeys(STRUCTURE, SCOPE),
    **dict.fromkeys(TABLE_PARTS | {"table"}, {"table"}),
    "li": SCOPE | {"ol", "ul"},
    "p": SCOPE | {"button"},
}
# Limits from the standard: how many identical formatting elements are reopened, and how many blocks and formatting
# elements the adoption agency algorithm crosses for one misnested end tag.
IDENTICAL_REOPENED = 3
BLOCKS_CROSSED = 8
FORMATTING_CROSSED = 3

TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
TAG = re.compile(rf"<(/?)([A-Za-z][^\s/>]*+)({TAG_REST})>(.*)", re.ASCII | re.DOTALL)
# A script may contain a nested script inside an HTML comment; the nested end tag doesn't close the outer script.
SCRIPT_END = r"</script[\s/>]"
WRITTEN_SCRIPT = rf"<script[\s/>](?:[^<-]++|(?!-->|{SCRIPT_END}).)*+(?:{SCRIPT_END})?"
SCRIPT_TEXT = rf"(?:[^<]++|<!(?=--)(?:[^<-]++|{WRITTEN_SCRIPT}|(?!-->|{SCRIPT_END}).)*+|(?!{SCRIPT_END})<)*+"
RAW_TEXTS = {tag: rf".*?(?=</{tag}[\s/>]|\Z)" for tag in sorted(HIDDEN | TEXT_ONLY)} | {
    "script": SCRIPT_TEXT
}
RAW_TEXT = "|".join(
    rf"{tag}(?=[\s/>]){TAG_REST}>{text}" for tag, text in RAW_TEXTS.items()
)
# Matches everything except plain text: a raw-text element up to its end tag, a tag, a comment or a declaration.
MARKUP = re.compile(
    rf"(<(?:{RAW_TEXT}|/?[a-z]{TAG_REST}>?|!--(?:-?>|.*?(?:--!?>|\Z))|(?:[!?]|/(?!\Z))[^>]*>?))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
ENTITY = re.compile(r"&(#?[A-Za-z0-9]+[;=]?)")
# Python treats the four information separators as whitespace, but Unicode doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"[\S{SEPARATORS}]+")
REMEMBERED_TAGS = 10_000
REMEMBERED_TAG_LENGTH = 200


def _decode_entity(entity: re.Match) -> str:
    # In a URL, ``&copy=1`` is a query parameter, not a copyright sign.
    return (
        unescape(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )


class Tag:
    """A parsed markup token. Comments, scripts and truncated tags have an empty ``name``."""

    __slots__ = ("attributes", "is_end", "keys", "name", "self_closing", "text")

    def __init__(self, markup: str):
        slash, name, raw_attrs, text = (
            match.groups() if (match := TAG.match(markup)) else ("", "", "", "")
        )
        self.name = "" if name.lower() in HIDDEN else name.lower()
        self.is_end = bool(slash)
        self.self_closing = raw_attrs.endswith("/")
        self.text = text
        self.attributes = {
            key.lower(): ENTITY.sub(
                _decode_entity, double_quoted or single_quoted or unquoted
            )
            for key, double_quoted, single_quoted, unquoted in reversed(
                ATTRIBUTE.findall(raw_attrs)
            )
        }
        classes = set(self.attributes.get("class", "").split())
        self.keys = [
            self.name,
            *[f"[{key}]" for key in self.attributes],
            *[f".{name}" for name in classes],
        ]


class _TagCache(dict):
    """Bounded cache of parsed tags. Pages from one site repeat the same short tags, so this avoids reparsing them."""

    def __missing__(self, markup: str) -> Tag:
        if len(self) >= REMEMBERED_TAGS:
            self.clear()
        return (
            self.setdefault(markup, Tag(markup))
            if len(markup) <= REMEMBERED_TAG_LENGTH
            else Tag(markup)
        )


TAGS = _TagCache()


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. Its descendants lie between ``index`` and ``end``; its text is a slice of ``Page.pieces``."""

    tag: Tag
    parent: "Element | None" = None
    children: "list[Element | str]" = field(default_factory=list)
    index: int = 0
    end: int = 0
    text_start: int = 0
    text_end: int = 0


class Page:
    """A parsed page. ``named`` indexes its elements by ``tag``, ``.class`` and ``[attribute]``, in document order."""

    def __init__(self, html: str):
        self.elements: list[Element] = []
        self.named: dict[str, list[Element]] = defaultdict(list)
        self.pieces: list[str] = []
        self._open = [root := Element(TAGS["<html>"])]
        self._open_count: dict[str, int] = defaultdict(int)
        self._unclosed: list[Tag] = []
        self._suspended: list[list[Tag]] = []
        self._push(TAGS["<head>"])
        self._read(html)
        self._enter_body()
        self._number(root)

    def text(self, element: Element) -> str:
        """Return the element's text content, with whitespace collapsed and trimmed."""
        text = "".join(
            map(unescape, self.pieces[element.text_start : element.text_end])
        )
        has_separators = not text.isprintable() and any(
            map(text.__contains__, SEPARATORS)
        )
        return " ".join(WORD.findall(text) if has_separators else text.split())

    def _read(self, html: str) -> None:
        """Build the element tree. Tags inside a template are only counted, to find where the template ends."""
        pos, template_counts = 0, defaultdict(int)
        while match := MARKUP.search(html, pos):
            text = html[pos : match.start()]
            tag = TAGS[match[0]]
            pos = match.end()
            open_counts = (
                template_counts if template_counts["template"] else self._open_count
            )
            if text and open_counts is not template_counts:
                self._text(text)
            if self_closing := tag.self_closing and (
                open_counts["svg"] or open_counts["math"]
            ):
                pos = pos - len(tag.text)
                tag = TAGS[match[0].removesuffix(tag.text)]
            if open_counts is template_counts or tag.name == "template":
                template_counts[tag.name] = max(
                    template_counts[tag.name]
                    + (-1 if tag.is_end else not self_closing),
                    0,
                )
            elif tag.is_end:
                self._end(tag.name)
            elif tag.name:
                self._start(tag)
        if html[pos:] and not template_counts["template"]:
            self._text(html[pos:])

    def _number(self, root: Element) -> None:
        """Flatten the completed tree into ``elements``, ``pieces`` and ``named``."""
        elements = self.elements
        pieces = self.pieces
        named = self.named
        parent, siblings, stack = None, iter([root]), []
        while True:
            for node in siblings:
                if isinstance(node, str):
                    pieces.append(node)
                    continue
                node.parent, node.index, node.text_start = (
                    parent,
                    len(elements),
                    len(pieces),
                )
                elements.append(node)
                for key in node.tag.keys:
                    named[key].append(node)
                stack.append(siblings)
                parent, siblings, node.children = node, iter(node.children), []
                break
            else:
                if parent is None:
                    return
                parent.end, parent.text_end = len(elements), len(pieces)
                parent, siblings = parent.parent, stack.pop()

    def _insert(self, node: Element | str, foster_parenting: bool = True) -> Element:
        """Append a node to the current element and return its parent.

        With ``foster_parenting``, content misplaced in a table is inserted before that table instead.
        """
        parent = self._open[-1]
        if parent.tag.name in TABLE_FRAME and foster_parenting:
            table = self._open[self._depth_of({"table"}, set())]
            table.parent.children.insert(table.parent.children.index(table), node)
            return table.parent
        parent.children.append(node)
        return parent

    def _push(self, tag: Tag) -> None:
        element = Element(tag)
        element.parent = self._insert(element, tag.name not in ALLOWED_IN_TABLE_FRAME)
        self._open.append(element)
        self._open_count[tag.name] += 1
        if tag.name in FRESH_FORMATTING:
            self._suspended.append(self._unclosed)
            self._unclosed = []

    def _finish(self) -> Tag:
        tag = self._open.pop().tag
        self._open_count[tag.name] -= 1
        if tag.name in FRESH_FORMATTING:
            self._unclosed = self._suspended.pop()
        return tag

    def _clear_to(self, depth: int) -> None:
        """Close all open descendants of the element at ``depth``.

        Unclosed formatting elements are queued to be reopened, but never outside their table cell.
        """
        while len(self._open) > depth + 1:
            if (popped := self._finish()).name in FORMATTING:
                duplicate_count = sum(
                    (tag.name, tag.attributes) == (popped.name, popped.attributes)
                    for tag in self._unclosed
                )
                if duplicate_count < IDENTICAL_REOPENED:
                    self._unclosed.insert(0, popped)

    def _pop_to(self, depth: int) -> None:
        self._clear_to(depth)
        self._finish()

    def _depth_of(self, names: set[str], boundaries: set[str]) -> int | None:
        if any(map(self._open_count.get, names)):
            for depth in range(len(self._open) - 1, 1, -1):
                if self._open[depth].tag.name in names:
                    return depth
                if self._open[depth].tag.name in boundaries:
                    break
        return None

    def _close(self, names: set[str], boundaries: set[str]) -> bool:
        if depth := self._depth_of(names, boundaries):
            self._pop_to(depth)
        return bool(depth)

    def _enter_body(self, tag: Tag | None = None) -> None:
        if self._open_count["head"]:
            self._pop_to(1)
            self._push(tag or TAGS["<body>"])

    def _text(self, text: str) -> None:
        has_content = bool(text.strip(" \t\n\f\r"))
        if has_content and self._open_count["head"]:
            self._enter_body()
        while self._unclosed and (
            has_content or self._open[-1].tag.name not in TABLE_FRAME
        ):
            self._push(self._unclosed.pop(0))
        self._insert(text, has_content)

    def _start(self, tag: Tag) -> None:
        name, open_counts = tag.name, self._open_count
        if open_counts["head"] and name not in HEAD:
            self._enter_body(tag if name == "body" else None)
        if name in FRAME or (name in TABLE_PARTS and not open_counts["table"]):
            return
        if name in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[name])
        if name in TABLE_PARTS:
            self._clear_to(self._depth_of(TABLE_FRAME, set()))
            if name not in ROW_GROUPS and self._open[-1].tag.name == "table":
                self._push(TAGS["<tbody>"])
            if name in CELLS and self._open[-1].tag.name in ROW_GROUPS:
                self._push(TAGS["<tr>"])
        elif name not in BLOCKS:
            if name == "a" and (open_counts["a"] or self._unclosed):
                self._end("a")
            while self._unclosed:
                self._push(self._unclosed.pop(0))
        elif open_counts["p"]:
            self._close({"p"}, END_LIMITS["p"])
        self._push(tag)
        if tag.text:
            self._insert(tag.text)
        if name in VOID or (
            tag.self_closing and (open_counts["svg"] or open_counts["math"])
        ):
            self._finish()

    def _end(self, name: str) -> None:
        if self._unclosed and (
            pending_tags := [tag for tag in self._unclosed if tag.name == name]
        ):
            self._unclosed.remove(pending_tags[-1])
        elif self._open[-1].tag.name == name and name not in FRAME:
            self._finish()
        elif name in FORMATTING:
            if depth := self._depth_of({name}, SCOPE):
                self._end_formatting(depth)
        elif (
            not self._close(
                HEADINGS if name in HEADINGS else {name},
                END_LIMITS.get(name, STRUCTURE),
            )
            and name == "p"
        ):
            self._push(TAGS["<p>"])
            self._finish()

    def _end_formatting(self, depth: int) -> None:
        """Close the formatting element at ``depth`` using the adoption agency algorithm.

        Blocks still open inside it are moved out, and their content is wrapped in a clone of the formatting element.
        """
        for _ in range(BLOCKS_CROSSED):
            formatting, *descendants = self._open[depth:]
            block_index = next(
                (
                    i
                    for i, element in enumerate(descendants)
                    if element.tag.name in STRUCTURE
                ),
                None,
            )
            if block_index is None:
                return self._pop_to(depth)
            block = descendants[block_index]
            block.parent.children.remove(block)
            del self._open[depth + block_index + 1 :]
            while len(self._open) > depth:
                self._finish()
            for element in descendants[:block_index][-FORMATTING_CROSSED:]:
                if element.tag.name in FORMATTING:
                    self._push(element.tag)
            clone = Element(formatting.tag, block, block.children)
            block.parent, block.children = self._insert(block), [clone]
            for element in descendants[block_index + 1 : block_index + 2]:
                element.parent = clone
            depth = len(self._open) + 1
            self._open += [block, clone, *descendants[block_index + 1 :]]
            self._open_count[clone.tag.name] += 1
