"""Parse HTML into an element tree, inferring omitted optional tags."""

import html
import re
from collections.abc import Collection

from pairloom.llm.html_text import tags

# As in browsers, elements nested deeper than this are attached at this depth.
MAX_DEPTH = 128

# Matches a comment, tag or declaration. No branch can fail once started, so matching is linear.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in tags.RAW_TEXT
}

# Scope boundaries: an explicit or implied end tag cannot close an element outside these.
_SCOPE = tags.CELLS | {"button", "caption", "table", "template"}
_TABLE_SCOPE = frozenset({"table", "template"})

# Maps a start tag to (elements it implicitly closes, scope boundaries).
_IMPLIED_ENDS = {
    "li": ({"li"}, _SCOPE | tags.LISTS),
    "option": ({"option"}, _SCOPE),
    "optgroup": ({"option", "optgroup"}, _SCOPE),
    "tr": (tags.TABLE_PARTS - tags.ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(tags.HEADINGS, (tags.HEADINGS, tags.BLOCKS)),
    **dict.fromkeys(tags.CELLS, (tags.CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(tags.ROW_GROUPS | {"caption"}, (tags.TABLE_PARTS, _TABLE_SCOPE)),
}


class Element:
    """An HTML element with its attributes, inline style and children (elements or strings)."""

    __slots__ = ("attributes", "children", "depth", "style", "tag")

    def __init__(self, tag: str, attributes: str = "", depth: int = 0):
        self.tag = tag
        self.depth = depth
        self.children: list[Element | str] = []
        self.attributes: dict[str, str] = {}
        for name, *value in _ATTRIBUTE.findall(attributes):
            self.attributes.setdefault(name.lower(), "".join(value))
        self.style: dict[str, str] = {}
        if "style" in self.attributes:
            for declaration in self.attributes["style"].lower().split(";"):
                name, _, value = declaration.partition(":")
                self.style[name.strip()] = value.partition("!")[0].strip()


def build_tree(markup: str) -> Element:
    """Parse an HTML page and return its ``body`` element."""
    markup = markup.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(markup, position):
        builder.add_text(_unescape(markup[position : match.start()]))
        position = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        attributes = match["attributes"]
        if match["end"]:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            builder.close({tag}, _SCOPE)
        elif tag in tags.RAW_TEXT:
            end = _RAW_TEXT_END[tag].search(markup, position).start()
            content, position = markup[position:end], end
            builder.add_text(_unescape(content) if tag == "textarea" else content)
    builder.add_text(_unescape(markup[position:]))
    return builder.open[0]


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


class _TreeBuilder:
    """Builds an element tree using a stack of open elements."""

    def __init__(self):
        self.open = [Element("body")]

    def add_text(self, text: str) -> None:
        parent = self.open[-1]
        if parent.tag in tags.PREFORMATTED and not parent.children:
            text = text.removeprefix("\n")
        if text:
            parent.children.append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in tags.TRANSPARENT:
            return
        if tag in tags.BLOCKS:
            self.close({"p"}, _SCOPE)
        while tag in _IMPLIED_ENDS and self.close(*_IMPLIED_ENDS[tag]):
            pass
        if tag in tags.CELLS and self.open[-1].tag in tags.ROW_GROUPS | {"table"}:
            self.start("tr")
        if self.open[-1].depth >= MAX_DEPTH:
            self.open.pop()
        element = Element(tag, attributes, self.open[-1].depth + 1)
        self.open[-1].children.append(element)
        if tag not in tags.VOID:
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br")
        elif tag == "table" or tag in tags.TABLE_PARTS:
            self.close({tag}, _TABLE_SCOPE)
        elif tag in tags.BLOCKS or tag in _SCOPE or tag in tags.NON_RENDERED:
            if not self.close({tag}, _SCOPE) and tag == "p":
                self.open[-1].children.append(Element("p"))
        elif index := self._find({tag}, _SCOPE):
            # A misnested inline end tag leaves descendant block elements open.
            self.open[index:] = [
                node for node in self.open[index:] if node.tag in tags.BLOCKS
            ]

    def close(self, target_tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost match in scope and its descendants. Return whether one was found."""
        if index := self._find(target_tags, scope):
            del self.open[index:]
        return index > 0

    def _find(self, target_tags: Collection[str], scope: Collection[str]) -> int:
        for index in range(len(self.open) - 1, 0, -1):
            if self.open[index].tag in target_tags:
                return index
            if self.open[index].tag in scope:
                break
        return 0
