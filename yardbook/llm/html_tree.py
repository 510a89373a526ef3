"""A lenient HTML tree builder based on the parsing rules of the HTML standard.

It infers omitted optional tags, ignores unmatched end tags, and never fails on malformed input.
Each tag is processed in constant time, regardless of tree depth.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable

# Tags grouped by how the HTML standard parses them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
FOREIGN_TAGS = frozenset("math svg".split())

# Scope boundaries: except for table tags, a tag inside one of these cannot close an element outside it.
SCOPE_TAGS = CELL_TAGS | frozenset(
    "applet button caption marquee object table template".split()
)

# Maps a start tag to the open elements it implicitly closes and the boundary elements that stop the search.
_IMPLIED_END_TAGS = {
    "li": (["li"], LIST_TAGS),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "option": (["option"], ["select"]),
    "optgroup": (["optgroup"], ["select"]),
    "rp": (["rp", "rt"], ["ruby"]),
    "rt": (["rp", "rt"], ["ruby"]),
    "a": (["a"], ["#block"]),
}

_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?(?: --!?> | \Z))
           | (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*) (?P<rest>(?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) (?: > | \Z)
           | [!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_DECIMAL_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    __slots__ = ("tag", "attributes", "children", "ended")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.attributes = attributes or {}
        self.children: list[Element | str] = []
        self.ended = False


def parse(markup: str) -> tuple[Element, list[str]]:
    """Parse a page into its body and stylesheets. Head elements, which are all invisible, are placed in the body too."""
    builder, stylesheets, pos = _TreeBuilder(), [], 0
    markup = (
        markup.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP.search(markup, pos):
        builder.text(_unescape(markup[pos : match.start()]))
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            builder.end(tag)
        elif tag:
            attributes = _parse_attributes(match["rest"])
            is_open = builder.start(
                tag, attributes, self_closing=match["rest"].endswith("/")
            )
            if tag in ("listing", "pre", "textarea") and markup.startswith("\n", pos):
                pos += 1
            if is_open and tag in RAW_TEXT_TAGS:
                end_match = re.compile(
                    rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE
                ).search(markup, pos)
                content = markup[pos : end_match.start()]
                pos = end_match.start()
                builder.text(_unescape(content) if tag == "textarea" else content)
                if tag == "style" and attributes.get("media", "").lower() in (
                    "",
                    "all",
                    "screen",
                ):
                    stylesheets.append(content)
    builder.text(_unescape(markup[pos:]))
    return builder.body, stylesheets


def _unescape(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Eight digits already exceed the Unicode range, and thousands would fail integer conversion.
    """
    return (
        html.unescape(_DECIMAL_CHAR_REFERENCE.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    """Maintains the stack of open elements and their depths, indexed by tag and by `#block` or `#scope` category."""

    def __init__(self):
        self.body = Element("body")
        self._stack = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if text and not (
            self._stack[-1].tag in TABLE_STRUCTURE_TAGS and text.isspace()
        ):
            self._attach(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether its element remains open."""
        if tag in ("html", "body"):
            self.body.attributes = attributes | self.body.attributes
        if tag in ("html", "head", "body", "colgroup") or (
            tag in TABLE_PART_TAGS and not self._prepare_table_for(tag)
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(
                _IMPLIED_END_TAGS[tag][0],
                unless_inside=["#scope", *_IMPLIED_END_TAGS[tag][1]],
            )
        if tag in BLOCK_TAGS:
            self._close(FOREIGN_TAGS, unless_inside=["#scope", "foreignobject"])
            self._close(["p"], unless_inside=["#scope"])
        if tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
            self._pop_to(len(self._stack) - 1)
        if tag == "table" and self._stack[-1].tag in TABLE_STRUCTURE_TAGS:
            self._close(["table"])

        element = Element(tag, attributes)
        if tag in VOID_TAGS or (
            self_closing and (tag in FOREIGN_TAGS or self._innermost(FOREIGN_TAGS))
        ):
            self._attach(element)
            return False
        self._push(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self._attach(Element(tag))
        elif tag == "template":
            self._close([tag])
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close([tag], unless_inside=["table", "template"])
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS:
            boundaries = ["#scope", *LIST_TAGS] if tag == "li" else ["#scope"]
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else [tag],
                    unless_inside=boundaries,
                )
                and tag == "p"
            ):
                self._attach(Element(tag))
        elif not self._close([tag], unless_inside=["#scope", "#block"]):
            # If an inline element's end tag is misnested inside a descendant block, close it when that block ends.
            if (depth := self._innermost([tag])) > self._innermost(["#scope"]):
                self._stack[depth].ended = True

    def _prepare_table_for(self, tag: str) -> bool:
        """Close or insert elements until a valid parent for the table part is on top. Return False outside a table."""
        depth = self._innermost(["table"])
        if depth <= self._innermost(["template"]):
            return False
        ancestors = [(ROW_GROUP_TAGS, "tbody"), (["tr"], "tr")][
            : 2 if tag in CELL_TAGS else 1 if tag == "tr" else 0
        ]
        for allowed_tags, implied_tag in ancestors:
            depth += 1
            if depth == len(self._stack) or self._stack[depth].tag not in allowed_tags:
                self._pop_to(depth)
                self._push(Element(implied_tag))
        self._pop_to(depth + 1)
        return True

    def _attach(self, node: Element | str) -> None:
        """Append a node to the current element. Table content outside a cell moves before the table (foster parenting)."""
        if self._stack[-1].tag in TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in TABLE_PART_TAGS
        ):
            self._stack[self._innermost(["table"]) - 1].children.insert(-1, node)
        else:
            self._stack[-1].children.append(node)

    def _innermost(self, categories: Iterable[str]) -> int:
        return max(
            [
                depths[-1]
                for category in categories
                if (depths := self._depths.get(category))
            ],
            default=0,
        )

    def _close(self, tags: Iterable[str], unless_inside: Iterable[str] = ()) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(unless_inside):
            return False
        self._pop_to(depth)
        return True

    def _push(self, element: Element) -> None:
        self._attach(element)
        for category in _get_tag_categories(element.tag):
            self._depths[category].append(len(self._stack))
        self._stack.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1].ended:
            for category in _get_tag_categories(self._stack.pop().tag):
                self._depths[category].pop()


def _get_tag_categories(tag: str) -> list[str]:
    return [tag] + ["#block"] * (tag in BLOCK_TAGS) + ["#scope"] * (tag in SCOPE_TAGS)
