"""Parse real-world HTML into an element tree, inferring omitted tags.

The tag sets and rules are condensed from the parsing and rendering chapters of the HTML standard.
"""

import html
import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

# As in browsers, elements nested beyond this depth become siblings. No text is lost.
MAX_DEPTH = 128

# Nesting levels needed from a table to its cell content. With fewer left, it is parsed as divs.
_TABLE_DEPTH_RESERVE = 5


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("thead tbody tfoot")
# Block elements render on their own lines. Spaced blocks are also surrounded by blank lines.
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | _tag_set(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup legend li main nav search section summary"
)

_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_PREFORMATTED_TAGS = _tag_set("listing pre textarea xmp")
_HIDDEN_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_FOREIGN_TAGS = _tag_set("math svg")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | _tag_set("table tr")
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | _tag_set("caption tr")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = CELL_TAGS | _TABLE_SCOPE | _tag_set("caption marquee object")
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - _tag_set("address div p")

# Each rule is (start tags, open elements they implicitly close, scope that bounds the search).
_IMPLIED_END_TAG_RULES = (
    (_tag_set("li"), _tag_set("li"), _ITEM_SCOPE),
    (_tag_set("dd dt"), _tag_set("dd dt"), _ITEM_SCOPE),
    (BLOCK_TAGS, _tag_set("p"), _SCOPE | _tag_set("button")),
    (HEADING_TAGS, HEADING_TAGS, _SCOPE | BLOCK_TAGS),
    (_tag_set("a"), _tag_set("a"), _SCOPE | BLOCK_TAGS),
    (_tag_set("optgroup option"), _tag_set("option"), _tag_set("select")),
    (_tag_set("rp rt"), _tag_set("rp rt"), _tag_set("ruby")),
    (_TABLE_PART_TAGS, CELL_TAGS | _tag_set("caption"), _TABLE_SCOPE),
    (_TABLE_PART_TAGS - CELL_TAGS, _tag_set("tr"), _TABLE_SCOPE),
    (ROW_GROUP_TAGS | _tag_set("caption"), ROW_GROUP_TAGS, _TABLE_SCOPE),
    (_tag_set("table"), _tag_set("table"), _SCOPE),
)

# Every alternative can also terminate at end of input, so unclosed markup causes no backtracking.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#(\d{9,})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its children and the style properties needed to render plain text."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    is_displayed: bool = True
    is_visible: bool = True
    keeps_spaces: bool = False


def parse_html(markup: str) -> Element:
    """Parse any string into an element tree, repairing malformed markup as a browser would."""
    builder = _TreeBuilder()
    for slash, tag, content in _tokens(markup.replace("\r\n", "\n").replace("\0", "")):
        if not tag:
            builder.add_text(content)
        elif slash:
            builder.end(tag)
        else:
            builder.start(tag, content)
    return builder.root


def _tokens(markup: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(slash, name, attributes)`` for tags and ``("", "", text)`` for text between them."""
    pos = 1 if markup.startswith("\ufeff") else 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            yield "", "", _unescape_entities(markup[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if tag:
            yield match["slash"], tag, match["attributes"]
        if (
            tag in _RAW_TEXT_TAGS
            and not match["slash"]
            and match["attributes"].strip() != "/"
        ):
            end_tag_pattern = re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
            raw_text = markup[
                pos : (pos := end_tag_pattern.search(markup, pos).start())
            ]
            yield "", "", (
                _unescape_entities(raw_text)
                if tag in ("textarea", "title")
                else raw_text
            )
    yield "", "", _unescape_entities(markup[pos:])


def _unescape_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate references: int() rejects thousands of digits, and eight already exceed Unicode.
    return html.unescape(
        _OVERLONG_REFERENCE.sub(lambda m: f"&#0{m[1].lstrip('0')[:8]}", text)
    )


class _TreeBuilder:
    def __init__(self):
        self.root = Element("html")
        self._open = [self.root]

    def start(self, tag: str, attribute_text: str) -> None:
        # No head element is needed: its content is never displayed, and other content closes it.
        if tag in ("html", "head", "colgroup"):
            return
        if (tag == "table" or tag in _TABLE_PART_TAGS) and len(
            self._open
        ) > MAX_DEPTH - _TABLE_DEPTH_RESERVE:
            tag = "div"
        if tag in _TABLE_PART_TAGS and not self._find({"table"}, _TABLE_SCOPE):
            return
        for start_tags, tags_to_close, scope in _IMPLIED_END_TAG_RULES:
            if tag in start_tags and (depth := self._find(tags_to_close, scope)):
                del self._open[depth:]
        if tag in _TABLE_PART_TAGS:
            del self._open[self._find(_TABLE_STRUCTURE_TAGS, _TABLE_SCOPE) + 1 :]
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self.start("tr", "")
            elif tag == "tr" and self._open[-1].tag == "table":
                self.start("tbody", "")

        element = _create_styled_element(tag, attribute_text, self._open[-1])
        del self._open[MAX_DEPTH:]
        self._insert(element, fits_table=tag in _TABLE_PART_TAGS)
        is_self_closing = attribute_text.endswith("/") and (
            tag in _FOREIGN_TAGS
            or (tag in _RAW_TEXT_TAGS and attribute_text.strip() == "/")
            or self._find(_FOREIGN_TAGS, BLOCK_TAGS)
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._open.append(element)

    def end(self, tag: str) -> None:
        scope = _TABLE_SCOPE if tag in _TABLE_PART_TAGS or tag == "table" else _SCOPE
        tags_to_close = HEADING_TAGS if tag in HEADING_TAGS else {tag}
        depth = self._find(tags_to_close, () if tag == "template" else scope)
        if not depth:
            if tag in ("br", "p"):
                self._insert(
                    _create_styled_element(tag, "", self._open[-1]), fits_table=False
                )
        elif (
            tag in BLOCK_TAGS
            or tag in _SCOPE
            or tag in _TABLE_PART_TAGS
            or tag in _HIDDEN_TAGS
        ):
            del self._open[depth:]
        else:
            # Closing an inline element does not close the block elements opened inside it.
            self._open[depth:] = [
                inner for inner in self._open[depth:] if inner.tag in BLOCK_TAGS
            ]

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag in _PREFORMATTED_TAGS and not parent.children:
            text = text.removeprefix("\n")
        if (
            text
            and parent.is_visible
            and not (parent.tag in _TABLE_STRUCTURE_TAGS and text.isspace())
        ):
            self._insert(text, fits_table=False)

    def _insert(self, child: Element | str, fits_table: bool) -> None:
        """Append to the current element. Table content outside a cell is moved before the table."""
        needs_foster_parent = (
            self._open[-1].tag in _TABLE_STRUCTURE_TAGS and not fits_table
        )
        if needs_foster_parent and (depth := self._find({"table"}, ())):
            self._open[depth - 1].children.insert(-1, child)
        else:
            self._open[-1].children.append(child)

    def _find(self, tags: Container[str], scope: Container[str]) -> int:
        """Return the depth of the innermost open element in ``tags`` within ``scope``, or 0."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope:
                break
        return 0


def _create_styled_element(tag: str, attribute_text: str, parent: Element) -> Element:
    """Create an element, resolving its style from tag defaults, its attributes and its parent."""
    attribute_matches = reversed(_ATTRIBUTE.findall(attribute_text))
    attributes = {name.lower(): "".join(values) for name, *values in attribute_matches}
    declarations = (
        decl.partition(":")
        for decl in attributes.get("style", "").lower().split(";")
        if decl
    )
    style = {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }

    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    display = style.get("display", "none" if is_hidden else "")
    visibility = style.get("visibility")
    white_space = style.get(
        "white-space", "pre" if parent.keeps_spaces or tag in _PREFORMATTED_TAGS else ""
    )
    return Element(
        tag,
        attributes,
        style,
        is_displayed=parent.is_displayed
        and tag not in _HIDDEN_TAGS
        and display != "none",
        is_visible=visibility == "visible"
        or (parent.is_visible and visibility not in ("collapse", "hidden")),
        keeps_spaces=white_space.startswith(("pre", "break-spaces")),
    )
