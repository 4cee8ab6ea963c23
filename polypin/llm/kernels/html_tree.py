"""Parse possibly malformed HTML into an element tree, inferring omitted tags."""

import re
from html import unescape

# Elements nested deeper than this become siblings, which bounds per-tag work and recursion depth.
MAX_DEPTH = 120

# Element categories from the HTML standard's parsing rules.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main menu nav ol p pre search section
    summary table ul xmp""".split()
)
CELLS = {"td", "th"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
_VOID = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = {"script", "style", "xmp", "iframe", "noembed", "noframes", "noscript"}
_ESCAPABLE_RAW_TEXT = {"title", "textarea"}
_FOREIGN = {"svg", "math"}
_DOCUMENT = {"html", "head", "body"}
_SCOPE = CELLS | {"table", "caption", "template", "object", "button"}
_CONTAINERS = BLOCKS | _SCOPE | _TABLE_PARTS
_LIST_SCOPE = _SCOPE | {"ul", "ol", "menu", "dir", "dl"}

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_SCOPE),
    "dd": ({"dd", "dt"}, _LIST_SCOPE),
    "dt": ({"dd", "dt"}, _LIST_SCOPE),
    "a": ({"a"}, _SCOPE | BLOCKS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "rt": ({"rt", "rp"}, {"ruby"}),
    "rp": ({"rt", "rp"}, {"ruby"}),
    "table": ({"table"}, CELLS | {"caption"}),
    "tr": (_TABLE_PARTS - ROW_GROUPS, {"table"}),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(ROW_GROUPS | {"caption", "colgroup"}, (_TABLE_PARTS, {"table"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS - HEADINGS)),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I)
    for tag in _RAW_TEXT | _ESCAPABLE_RAW_TEXT
}
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children = tag, []
        matches = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        self.attributes = {name.lower(): "".join(values) for name, *values in matches}


class Document(Element):
    """The root, representing both ``html`` and ``body``. Also tracks the ``style`` elements."""

    __slots__ = ("sheets",)

    def __init__(self):
        super().__init__("body")
        self.sheets: list[Element] = []

    def adopt(self, attributes: dict[str, str]) -> None:
        """Merge in a start tag's attributes, appending classes and keeping other existing values."""
        classes = f"{self.attributes.get('class', '')} {attributes.get('class', '')}"
        self.attributes = attributes | self.attributes | {"class": classes}


def parse(html: str) -> Document:
    """Parse any string into an element tree. Head content is included as non-rendered elements."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.add(_decode_entities(html[pos : markup.start()]))
        pos = markup.end()
        slash, tag, attributes = markup.groups()
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag := tag.lower(), attributes)
            if tag in _RAW_TEXT_END_PATTERNS and builder.is_open(tag):
                start = pos
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                builder.add(
                    html[start:pos]
                    if tag in _RAW_TEXT
                    else _decode_entities(html[start:pos])
                )
    builder.add(_decode_entities(html[pos:]))
    return builder.root


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self):
        self.root = Document()
        self._open, self._tags = [self.root], ["body"]

    def is_open(self, tag: str) -> bool:
        return tag in self._tags

    def add(self, child: Element | str) -> None:
        self._open[-1].children.append(child)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in _DOCUMENT:
            return self.root.adopt(Element(tag, attributes).attributes)
        if tag in _TABLE_PARTS and not self.is_open("table"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close_outermost(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close_outermost({"p"}, _SCOPE)
        if tag in _TABLE_PARTS:
            self._make_place_in_table(tag)
        self._close_from(MAX_DEPTH)
        self.add(element := Element(tag, attributes))
        if tag == "style" and not self.is_open("template"):
            self.root.sheets.append(element)
        is_self_closing = attributes.endswith("/") and not _FOREIGN.isdisjoint(
            [tag, *self._tags]
        )
        if tag not in _VOID and not is_self_closing:
            self._open.append(element)
            self._tags.append(tag)

    def end(self, tag: str) -> None:
        if tag in _DOCUMENT:
            return
        matching_tags = HEADINGS if tag in HEADINGS else (tag,)
        scope_boundaries = (
            ("table",) if tag in _TABLE_PARTS or tag == "table" else _SCOPE
        )
        for depth in range(len(self._tags) - 1, 0, -1):
            if self._tags[depth] in matching_tags:
                return self._close(depth)
            if self._tags[depth] in scope_boundaries and tag != "template":
                break
        if tag in ("p", "br"):
            self.add(Element(tag))

    def _close(self, depth: int) -> None:
        """Close the element at ``depth``. Blocks opened inside an inline element stay open."""
        if self._tags[depth] not in _CONTAINERS and not BLOCKS.isdisjoint(
            self._tags[depth:]
        ):
            del self._open[depth], self._tags[depth]
        else:
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        del self._open[depth:], self._tags[depth:]

    def _close_outermost(
        self, tags_to_close: set[str], scope_boundaries: set[str]
    ) -> None:
        if tags_to_close.isdisjoint(self._tags):
            return
        for depth in range(len(self._tags) - 1, 0, -1):
            if self._tags[depth] in tags_to_close:
                self._close_from(depth)
            elif self._tags[depth] in scope_boundaries:
                return

    def _make_place_in_table(self, tag: str) -> None:
        """Close elements up to the nearest table, row group or row. Open a row if a cell needs one."""
        while (
            self._tags[-1] not in ("table", "tr") and self._tags[-1] not in ROW_GROUPS
        ):
            self._close_from(-1)
        if tag in CELLS and self._tags[-1] != "tr":
            self.start("tr")
