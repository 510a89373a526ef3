"""The subset of the CSS cascade that affects a page's text.

Supports tag, class and ID selectors with descendant and child combinators. Selectors that use
anything else, such as `:hover`, and device-dependent rules are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from yardbook.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|text-align|list-style)(?:-type)?\s*:\s*([a-z-]+)[^;!]*(!\s*important)?"
)
_COMPOUND = r"(?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+"
_SELECTOR = re.compile(rf"{_COMPOUND}(?:(?: ?> ?| ){_COMPOUND})*+")
_STEP = re.compile(rf"(>?) ?({_COMPOUND})")
_NAME = re.compile(r"\*|[.#]?[\w-]+")
_SCREEN_MEDIA_QUERY = re.compile(
    r"\s*@media\s+(?:only\s+)?(?:all|screen)\s*", re.IGNORECASE
)

# Outranks the (IDs, classes, tags) specificity of any selector.
_INLINE_SPECIFICITY = (float("inf"), 0, 0)

Declarations = dict[str, tuple[bool, int, str]]


def resolve_styles(
    body: Element, stylesheets: Iterable[str]
) -> dict[Element, dict[str, str]]:
    """Resolve the properties declared for each element by stylesheets or inline styles.

    Precedence is `!important` first, then inline style, then selector specificity, then the later rule.
    """
    styles = {}
    stack = [(body, frozenset([_build_selector_tree(stylesheets)]), [])]
    while stack:
        element, ancestor_matches, parent_matches = stack.pop()
        names = _names(element)
        matches = [
            selector
            for prefix in ancestor_matches
            for selector in prefix.continued("", names)
        ]
        matches += [
            selector
            for prefix in parent_matches
            for selector in prefix.continued(">", names)
        ]
        rules = [(selector.weight, selector.declared) for selector in matches]
        if "style" in element.attributes:
            rules.append(
                (_INLINE_SPECIFICITY, _parse_declarations(element.attributes["style"]))
            )
        if rules:
            styles[element] = _resolve_precedence(rules)
        if new_prefixes := [
            selector
            for selector in matches
            if selector.longer and selector not in ancestor_matches
        ]:
            ancestor_matches = ancestor_matches.union(new_prefixes)
        stack.extend(
            (child, ancestor_matches, matches)
            for child in element.children
            if isinstance(child, Element)
        )
    return styles


@dataclass(eq=False)
class _Selector:
    """A selector trie node with its declarations. `longer` indexes its children by combinator and one simple selector."""

    weight: tuple[int, int, int] = (0, 0, 0)
    declared: Declarations = field(default_factory=dict)
    longer: dict[tuple[str, str], dict[frozenset[str], _Selector]] = field(
        default_factory=dict
    )

    def extend(self, combinator: str, compound: str) -> _Selector:
        names = [
            name if name[0] in ".#" else name.lower()
            for name in _NAME.findall(compound)
        ]
        ids, classes, tags = self.weight
        specificity = (
            ids + compound.count("#"),
            classes + compound.count("."),
            tags + (compound[0] not in "*.#"),
        )
        bucket = self.longer.setdefault((combinator, names[-1]), {})
        return bucket.setdefault(frozenset(names), _Selector(specificity))

    def continued(self, combinator: str, names: set[str]) -> Iterator[_Selector]:
        """Yield the selectors that extend this one via `combinator` and match an element with these names."""
        for name in names if self.longer else ():
            bucket = self.longer.get((combinator, name), {})
            yield from (
                selector for required, selector in bucket.items() if required <= names
            )


def _build_selector_tree(stylesheets: Iterable[str]) -> _Selector:
    """Build the selector trie and return its root, the empty selector."""
    root = _Selector()
    for order, (selectors, block) in enumerate(
        rule for stylesheet in stylesheets for rule in _parse_rules(stylesheet)
    ):
        declarations = _parse_declarations(block, order)
        # Strip bracketed content: it may contain commas, and only occurs in unsupported selectors anyway.
        selector_list = (
            re.sub(r"[(\[][^)\]]*", "(", selectors).split(",") if declarations else []
        )
        for selector_text in filter(
            _SELECTOR.fullmatch, (" ".join(raw.split()) for raw in selector_list)
        ):
            selector = root
            for combinator, compound in _STEP.findall(selector_text):
                selector = selector.extend(combinator, compound)
            for name, declaration in declarations.items():
                selector.declared[name] = max(
                    selector.declared.get(name, declaration), declaration
                )
    return root


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of each stylesheet rule that applies to all screens."""
    open_blocks: list[tuple[str, bool]] = []
    is_applicable = True
    parts = re.split(
        r"([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)|<!--|-->", "", stylesheet)
    )
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            prelude = text.rpartition(";")[2]
            open_blocks.append((prelude, is_applicable))
            is_applicable = is_applicable and bool(
                _SCREEN_MEDIA_QUERY.fullmatch(prelude)
            )
        elif open_blocks:
            prelude, is_applicable = open_blocks.pop()
            if is_applicable:
                yield prelude, text


def _parse_declarations(block: str, order: int = 0) -> Declarations:
    """Map each property that affects text to its `!important` flag, rule order and value."""
    matches = sorted(
        _DECLARATION.findall(block.lower()), key=lambda match: bool(match[2])
    )
    return {name: (bool(important), order, value) for name, value, important in matches}


def _names(element: Element) -> set[str]:
    classes = element.attributes.get("class", "").split()
    return {
        "*",
        element.tag,
        f"#{element.attributes.get('id', '')}",
        *(f".{name}" for name in classes),
    }


def _resolve_precedence(rules: Iterable[tuple[tuple, Declarations]]) -> dict[str, str]:
    ranked = sorted(
        (important, specificity, order, name, value)
        for specificity, declarations in rules
        for name, (important, order, value) in declarations.items()
    )
    return {name: value for *_, name, value in ranked}
