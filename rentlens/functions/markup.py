"""Extract listing cards from a page of possibly malformed HTML.

The page is tokenized and built into a tree using the HTML5 recovery rules for missing or misplaced
tags, limited to those that affect a card's content: implied end tags, formatting elements that are
reconstructed or misnested across a block, and foster parenting of misplaced table content.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Collection, Mapping
from html import unescape
from html.entities import html5
from itertools import pairwise

_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)[^>=]*+)*+>?+"""
_TEXT_ONLY = "script|style|title|textarea|iframe|noembed|noframes|xmp"
# Capture groups: the tag, the name of a raw text element, and that element's content.
_MARKUP = re.compile(
    rf"""<(?:
        ((?:/[a-z]|({_TEXT_ONLY})(?=[\s/>])|[a-z]){_TAG_REST}) (?(2)((?:[^<]+|<(?!/\2[\s/>]))*))
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | (?:[!?]|/(?!\0\Z))[^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_SVG = re.compile(r"<svg(?=[\s>]).*?(?:</svg|\Z)", re.ASCII | re.DOTALL | re.IGNORECASE)
_SELF_CLOSED = re.compile(
    rf"<({_TEXT_ONLY})(?=[\s/])([^<>]*)/>", re.ASCII | re.IGNORECASE
)
_NAME = re.compile(r"/?([^\s/>]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_CLASS_TOKEN = re.compile(r"\S+", re.ASCII)
_ENTITY = re.compile(r"&(#?[a-zA-Z0-9]+[;=]?)")
_LONG_CODE = re.compile(r"(?<=&#)[0-9]{10,}")
_WHITE_SPACE = "\t\n\v\f\r" + "".join(
    filter(str.isspace, map(chr, range(0x20, 0x3001)))
)

_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NEVER_OPEN = _VOID | {"html", "head", "body"}
_FORMATTING = set("a b big code em font i nobr s small strike strong tt u".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
# Nesting level of each table element. Cells and captions hold content; the rest hold table elements.
_TABLE_LEVELS = dict(table=0, caption=1, thead=1, tbody=1, tfoot=1, tr=2, td=3, th=3)
_CELLS = {"caption", "td", "th", "object", "template"}
_GRID = _TABLE_LEVELS.keys() - _CELLS
_SCOPES = _CELLS | {"table"}
_STRUCTURE = _BLOCKS | _CELLS | _GRID | {"button", "noscript", "select"}
# Start tags that do not trigger reconstruction of the active formatting elements.
_NOT_INLINE = _BLOCKS | {*_TABLE_LEVELS, *_TEXT_ONLY.split("|"), "link", "meta"}
# HTML5 reconstructs at most three identical tags. Capping the total keeps parsing time linear.
_MAX_EQUAL_FORMATS, _MAX_FORMATS = 3, 32

# End tag -> scope boundaries that stop the search for its open element.
_BARRIERS = dict.fromkeys(_STRUCTURE, _SCOPES) | dict.fromkeys(_TABLE_LEVELS, {"table"})
_BARRIERS |= {"p": _SCOPES | {"button"}, "li": _SCOPES | {"ul", "ol"}}
# Start tag -> (open siblings that it implicitly closes, scope boundaries).
_ITEM_BARRIERS = _STRUCTURE - {"address", "div", "p"}
_ENDS_SIBLING = {"li": ({"li"}, _ITEM_BARRIERS), "table": ({"table"}, _CELLS)}
_ENDS_SIBLING |= dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_BARRIERS))


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric references that `int` would reject."""
    return unescape(_LONG_CODE.sub(lambda m: m[0].lstrip("0")[:9] or "0", text))


def _decode_attribute(value: str) -> str:
    """Decode HTML entities in an attribute, preserving query strings such as `?a=1&copy=2`."""
    if "&" not in value:
        return value
    return _ENTITY.sub(
        lambda m: _decode_entities(m[0]) if m[1][0] == "#" or m[1] in html5 else m[0],
        value,
    )


class _TreeBuilder:
    """Builds a page's tree in `root`. Each element is a list: start tag metadata, then children."""

    def __init__(self, html: str, tag_metadata: Mapping):
        # Inside SVG, even raw text elements can be self-closing.
        html = _SVG.sub(lambda svg: _SELF_CLOSED.sub(r"<\1\2></\1>", svg[0]), html)
        # The NUL sentinel, later removed from text, stops a truncated tag ending in a quoted ">".
        parts = _MARKUP.split(html.replace("\r\n", "\n").replace("\r", "\n") + "\0")
        stack, names, depths = self.stack, self.names, self.depths = (
            [[]],
            [""],
            defaultdict(list),
        )
        # `formats` holds the active formatting elements and depths for the page and each open cell.
        self.root = stack[0]
        self.formats = [[]]
        self.cut_short = False
        for tag, raw_text, text in zip(parts[1::4], parts[3::4], parts[4::4]):
            name, is_end, _, _ = metadata = tag_metadata[tag]
            if not is_end:
                if name and (not _TABLE_LEVELS.get(name) or depths["table"]):
                    self._start(name, [metadata, raw_text] if raw_text else [metadata])
                    if name in _NEVER_OPEN or tag[-2] == "/" and depths["svg"]:
                        self._pop()
            elif name in _FORMATTING:
                self._end_formatting(name)
            elif name == names[-1]:
                self._pop()
            else:
                targets = _HEADINGS if name in _HEADINGS else {name}
                self._close(targets, _BARRIERS.get(name, _STRUCTURE))
            text = _decode_entities(text) if "&" in text else text
            in_grid = names[-1] in _GRID
            if (in_grid or self.cut_short) and text.strip(
                "\0 \t\n\f" if in_grid else "\0"
            ):
                self._reopen()
                self._insert(text)
            elif text:
                stack[-1].append(text)

    def _start(self, name: str, element: list) -> None:
        if name not in _NOT_INLINE:
            if name == "a" and self.formats[-1]:
                self._end_formatting(name)
            self._reopen()
        elif name in _BLOCKS:
            if name in _ENDS_SIBLING and (name != "li" or self.depths[name]):
                self._close(*_ENDS_SIBLING[name])
            if self.depths["p"]:
                self._close({"p"}, _BARRIERS["p"])
            if name in _HEADINGS and self.names[-1] in _HEADINGS:
                self._pop()
        elif level := _TABLE_LEVELS.get(name):
            while self.names[-1] not in _GRID or _TABLE_LEVELS[self.names[-1]] >= level:
                self._pop()
        new_entry = self._push(element)
        if name in _FORMATTING:
            (formats := self.formats[-1]).append(new_entry)
            if len(formats) > _MAX_EQUAL_FORMATS:
                duplicates = [entry for entry in formats if entry[0][0] == element[0]]
                evicted = (
                    duplicates[0] if len(duplicates) > _MAX_EQUAL_FORMATS else None
                )
                formats[:] = [entry for entry in formats if entry is not evicted][
                    -_MAX_FORMATS:
                ]

    def _insert(self, node: list | str) -> None:
        if self.names[-1] in _GRID and (
            type(node) is str or node[0][0] not in _TABLE_LEVELS
        ):
            self.stack[self.depths["table"][-1] - 1].insert(-1, node)
        else:
            self.stack[-1].append(node)

    def _push(self, element: list) -> tuple[list, int]:
        self._insert(element)
        self.depths[name := element[0][0]].append(depth := len(self.stack))
        self.stack.append(element)
        self.names.append(name)
        if name in _CELLS:
            self.formats.append([])
        return element, depth

    def _pop(self) -> list:
        self.depths[name := self.names.pop()].pop()
        if name in _CELLS:
            self.formats.pop()
        self.cut_short = self.cut_short or name in _FORMATTING or name in _CELLS
        return self.stack.pop()

    def _is_open(self, element: list, depth: int) -> bool:
        return depth < len(self.stack) and self.stack[depth] is element

    def _innermost(self, names: Collection[str]) -> int:
        return max(
            [depths[-1] for name in names if (depths := self.depths.get(name))],
            default=0,
        )

    def _close(self, targets: Collection[str], boundaries: Collection[str]) -> None:
        top = self.names[-1]
        depth = self._innermost(targets)
        if (
            top in targets
            or depth
            and top not in boundaries
            and self._innermost(boundaries) <= depth
        ):
            while len(self.stack) > depth:
                self._pop()

    def _reopen(self) -> None:
        if self.cut_short:
            formats, self.cut_short = self.formats[-1], False
            formats[:] = [
                entry if self._is_open(*entry) else self._push(entry[0][:1])
                for entry in formats
            ]

    def _end_formatting(self, name: str) -> None:
        formats = self.formats[-1]
        if formats and formats[-1][0] is self.stack[-1] and self.names[-1] == name:
            self._pop()
            formats[:], self.cut_short = formats[:-1], False
        elif not (matches := [entry for entry in formats if entry[0][0][0] == name]):
            self._close({name}, _STRUCTURE)
        elif (
            not self._is_open(*matches[-1])
            or self._innermost(["table"]) < matches[-1][1]
        ):
            formats[:] = [entry for entry in formats if entry is not matches[-1]]
            if self._is_open(*matches[-1]):
                self._lift_blocks(*matches[-1])

    def _lift_blocks(self, element: list, depth: int) -> None:
        """Close a formatting element, reparenting its open blocks and cloning it inside each one."""
        popped = [self._pop() for _ in self.stack[depth:]][::-1]
        formats = self.formats[-1]
        while popped and popped[-1][0][0] not in _STRUCTURE:
            popped.pop()
        for parent, child in pairwise(popped):
            if child[0][0] in _STRUCTURE:
                self._push([child[0], parent.pop()])
                child[0] = element[0]
            formats[:] = [
                self._push(child[:1]) if entry[0] is child else entry
                for entry in formats
            ]


class Page:
    """A parsed page whose elements are indexed by their position in document order."""

    # Extraction rules for fields that are not simply the matched element's stripped text.
    RULES = {
        "area_text": "icon",
        "bedrooms_text": "icon",
        "location_text": "unstripped",
    }

    def __init__(self, html: str, tag_metadata: Mapping):
        texts, selector_index = self.texts, self.selected = [""], defaultdict(list)
        metadata, parents, ends = self.facts, self.parents, self.ends = {}, {}, {}
        stack = [(0, iter(_TreeBuilder(html, tag_metadata).root))]
        while stack:
            for node in stack[-1][1]:
                if type(node) is list:
                    parents[position := len(texts)], content = stack[-1][0], iter(node)
                    for selector in metadata.setdefault(position, next(content))[2]:
                        selector_index[selector].append(position)
                    stack.append((position, content))
                    texts.append("")
                    break
                texts.append(node)
            else:
                ends[stack.pop()[0]] = len(texts)

    def first(self, selectors: Collection[str], within: int) -> int | None:
        """Find the first descendant matching a `name`, `.token` or `name.token`, tried in order."""
        for selector in selectors:
            index = bisect_right(matches := self.selected[selector], within)
            if index < len(matches) and matches[index] < self.ends[within]:
                return matches[index]
        return None

    def value(self, field: str, position: int | None) -> str | None:
        """Return a field's text from the element at `position` or, for an icon, a span beside it."""
        rule = self.RULES.get(field)
        if position and rule == "icon":
            position = self.first(["span"], self.parents[position])
        text = position and "".join(self.texts[position : self.ends[position]]).replace(
            "\0", ""
        )
        # The location is later sliced at a fixed offset, so leading whitespace must be preserved.
        return text if rule == "unstripped" else text and text.strip(_WHITE_SPACE)


class _TagMetadata(dict):
    """Per-page cache of parsed tags: `(name, is_end, selectors, attributes)`.

    Most tags repeat across a site, so the previous page's entries are reused through `known`.
    Others, such as each ad's link, are evicted as soon as a page does not use them.
    """

    def __init__(self, known: Mapping | None = None):
        self.known = dict(known or {})

    def __missing__(self, tag: str | None) -> tuple:
        if tag in self.known:
            return self.setdefault(tag, self.known[tag])
        if tag is None or not tag.endswith(">"):
            return "", False, (), {}
        name = (name_match := _NAME.match(tag))[1].lower()
        raw_attributes = reversed(_ATTRIBUTE.findall(tag, name_match.end()))
        attributes = {
            key.lower(): _decode_attribute("".join(value))
            for key, *value in raw_attributes
        }
        tokens = _CLASS_TOKEN.findall(attributes.get("class", ""))
        selectors = [
            name,
            *[f"{prefix}.{token}" for token in tokens for prefix in ("", name)],
        ]
        return self.setdefault(tag, (name, tag.startswith("/"), selectors, attributes))


class CardParser:
    """Parses cards given their CSS class, id attribute and each field's classes in priority order."""

    def __init__(
        self, card: str, id_attribute: str, tokens: Mapping[str, Collection[str]]
    ):
        self.card = f"div.{card}"
        self.id_attribute = id_attribute
        self.facts = _TagMetadata()
        self.marks = {
            field: [f".{token}" for token in field_tokens]
            for field, field_tokens in tokens.items()
        }

    def read(self, html: str) -> list[dict]:
        """Return one dict per card in document order, with None for missing fields."""
        self.facts = _TagMetadata(self.facts)
        cards = enumerate((page := Page(html, self.facts)).selected[self.card], 1)
        return [
            {"card_pos": position, **self.fields(page, card)}
            for position, card in cards
        ]

    def fields(self, page: Page, card: int) -> dict:
        """Extract a card's link attributes and text fields."""
        link_attributes = (
            page.facts[anchor][3] if (anchor := page.first(["a"], card)) else {}
        )
        texts = {
            field: page.value(field, page.first(selectors, card))
            for field, selectors in self.marks.items()
        }
        values = {
            "id": link_attributes.get(self.id_attribute),
            "href": link_attributes.get("href"),
            **texts,
        }
        return {"has_anchor": bool(anchor), **values}
