"""Apply the rules in a page's embedded style sheets that affect visibility and line breaks.

Tag, class and id selectors, with descendant and child combinators, are matched exactly. A rule that
depends on anything else, such as viewport width or siblings, is marked ``doubtful``: it cannot hide
content, but can override a rule that does. This preserves text when visibility is uncertain.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from polypin.llm.kernels.html_tree import Document, Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_HIDDEN_VALUES = ("none", "hidden", "collapse")

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SCREEN_MEDIA = re.compile(r"@media\s*+(?:only\s++)?(?:screen|all)?", re.I)
_NON_SCREEN_AT_RULE = re.compile(
    r"@media\s*+(?:only\s++)?(?:print|speech)\Z|@[\w-]*keyframes", re.I
)
# These select generated content or states that require user interaction.
_PSEUDO_ELEMENT_OR_STATE = re.compile(
    r"::|(?<!\():(?:before|after|hover|focus|active|target)\b", re.I
)
_CONDITION = re.compile(r"\[[^\]]*+\]?|(?<!\\):[\w-]++(?:\([^)]*+\)*+)?")
_SELECTOR = re.compile(r"(?:[^,(]++|\([^)]*+\)?)++")
_SELECTOR_STEP = re.compile(r"([^\s>]++)\s*+(>?)")
_NAME = re.compile(r"[.#]?(?:\\.|[^.#*])++")

# An element's simple selectors: ``tag``, ``.class`` and ``#id``.
_Names = frozenset[str]


@dataclass(frozen=True)
class _Rule:
    """A CSS selector and its declarations.

    ``steps`` lists the compound selectors from right to left. Each holds the names an element must
    have, and whether it must match the very next element up the path rather than any ancestor.
    """

    steps: list[tuple[_Names, bool]]
    specificity: tuple[int, int, int]
    doubtful: bool
    declarations: list[tuple[str, str, str]]

    def selects(self, path: list[_Names]) -> bool:
        """Return whether the selector matches the last element of a root-to-element path."""
        depths = [len(path)]
        for names, is_direct in self.steps:
            candidates = (
                [depth - 1 for depth in depths if depth]
                if is_direct
                else range(depths[-1])
            )
            if not (depths := [depth for depth in candidates if names <= path[depth]]):
                return False
        return True


def parse_inline_style(element: Element) -> dict[str, str]:
    """Return any ``display``, ``visibility`` and ``white-space`` values in an element's ``style``."""
    style = element.attributes.get("style")
    return (
        {name: value for name, value, _ in _DECLARATION.findall(style.lower())}
        if style
        else {}
    )


def apply_style_sheets(document: Document) -> None:
    """Write the cascaded values to the ``style`` attribute of each element that matches a rule."""
    rules_by_name = defaultdict(list)
    for source_order, rule in enumerate(
        rule for sheet in document.sheets for rule in _parse_rules(sheet)
    ):
        rules_by_name[min(rule.steps[0][0], default="*")].append(
            (rule.specificity, source_order, rule)
        )

    def visit(parent: Element, ancestors: list[_Names]) -> None:
        for child in parent.children:
            if isinstance(child, Element):
                path = [*ancestors, _get_selector_names(child)]
                candidates = sorted(
                    entry
                    for name in ("*", *path[-1])
                    for entry in rules_by_name.get(name, ())
                )
                if rules := [rule for *_, rule in candidates if rule.selects(path)]:
                    child.attributes["style"] = _cascade(
                        rules, child.attributes.get("style", "")
                    )
                visit(child, path)

    if rules_by_name:
        visit(
            document,
            [_get_selector_names(document) | {"html"}, _get_selector_names(document)],
        )


def _get_selector_names(element: Element) -> _Names:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return frozenset([element.tag, f"#{element.attributes.get('id', '')}", *classes])


def _cascade(rules: list[_Rule], inline_style: str) -> str:
    """Resolve declarations by precedence: ``!important``, inline style, later rules, earlier rules."""
    declarations = [
        (*decl, rule.doubtful) for rule in rules for decl in rule.declarations
    ]
    declarations += [
        (*decl, False) for decl in _DECLARATION.findall(inline_style.lower())
    ]
    style = {}
    for name, value, _, is_uncertain in sorted(
        declarations, key=lambda decl: bool(decl[2])
    ):
        if not is_uncertain or style.get(name) in _HIDDEN_VALUES:
            style[name] = value
    return ";".join(map(":".join, style.items()))


def _parse_rules(sheet: Element) -> Iterator[_Rule]:
    """Yield the style sheet's rules that affect on-screen layout."""
    text = "".join(child for child in sheet.children if isinstance(child, str))
    preludes = [f"@media {sheet.attributes.get('media', '').strip()}"]
    for content, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", text)):
        if brace == "{":
            preludes.append(content.rpartition(";")[2].strip())
        elif len(preludes) > 1:
            prelude = preludes.pop()
            declarations = _DECLARATION.findall(content.lower())
            if declarations and not any(map(_NON_SCREEN_AT_RULE.match, preludes[:2])):
                is_conditional = len(preludes) > 2 or not all(
                    map(_SCREEN_MEDIA.fullmatch, preludes)
                )
                for selector in _SELECTOR.findall(prelude):
                    if selector.strip() and not _PSEUDO_ELEMENT_OR_STATE.search(
                        selector
                    ):
                        yield _build_rule(selector, declarations, is_conditional)


def _build_rule(
    selector: str, declarations: list[tuple[str, str, str]], is_conditional: bool
) -> _Rule:
    """Build a rule from a selector, dropping its sibling, attribute and pseudo-class conditions."""
    simplified, num_conditions = _CONDITION.subn("*", selector)
    simplified = re.split("[+~&]", simplified)[-1]
    steps = [
        (
            frozenset(map(_normalize_selector_name, _NAME.findall(compound))),
            bool(combinator) or not index,
        )
        for index, (compound, combinator) in enumerate(
            reversed(_SELECTOR_STEP.findall(simplified) or [("*", "")])
        )
    ]
    prefixes = [name[:1] for names, _ in steps for name in names]
    is_uncertain = is_conditional or simplified != selector
    specificity = (
        prefixes.count("#"),
        prefixes.count(".") + num_conditions + is_uncertain,
        len(prefixes),
    )
    return _Rule(steps, specificity, is_uncertain, declarations)


def _normalize_selector_name(written: str) -> str:
    return written.replace("\\", "") if written[0] in ".#" else written.lower()
