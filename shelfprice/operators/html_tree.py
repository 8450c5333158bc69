"""A small, lenient HTML tree built on the standard library's ``html.parser``.

Listing and product pages are parsed inside Spark tasks (see ``extract.py``).
Only what the page extractors need is modelled: elements with attributes and
children, text runs, and the few lookups they use (first descendant, all
descendants, next sibling) with class matching by token or by the whole class
value.  The tree follows the forgiving rules of common HTML soup parsers:

* void elements (``img``, ``br``, ...) never hold children;
* an end tag closes the most recent open element of that name and everything
  opened after it; an end tag with no open element of that name is ignored;
* whatever is still open at the end of the input is closed, so truncated pages
  are read as far as they go;
* entities are decoded in text and attribute values;
* comments and the bodies of ``script``/``style``/``template`` do not count as
  text.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source "
    "track wbr basefont bgsound command frame image isindex nextid spacer".split()
)
NON_TEXT_ELEMENTS = frozenset(("script", "style", "template"))


class Node:
    __slots__ = ("tag", "attrs", "children", "classes", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        cls = attrs.get("class")
        self.classes = tuple(cls.split()) if cls else ()

    # -- matching -------------------------------------------------------
    def has_class(self, cls: str) -> bool:
        """True when ``cls`` is one of the class tokens, or, for a value with
        spaces, when the tokens joined by single spaces equal it."""
        if " " in cls:
            return " ".join(self.classes) == cls
        return cls in self.classes

    def matches(self, tag: str | None, cls: str | None, attr: str | None = None) -> bool:
        return (
            (tag is None or self.tag == tag)
            and (cls is None or self.has_class(cls))
            and (attr is None or attr in self.attrs)
        )

    # -- traversal ------------------------------------------------------
    def descendants(self):
        """Element descendants in document order."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if type(child) is Node:
                    yield child
                    if child.children:
                        stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find_all(self, tag: str | None = None, cls: str | None = None, attr: str | None = None) -> list:
        return [n for n in self.descendants() if n.matches(tag, cls, attr)]

    def find(self, tag: str | None = None, cls: str | None = None, attr: str | None = None):
        for n in self.descendants():
            if n.matches(tag, cls, attr):
                return n
        return None

    def next_sibling(self, tag: str):
        """First later sibling element with the given tag name."""
        if self.parent is None:
            return None
        siblings = self.parent.children
        seen = False
        for child in siblings:
            if child is self:
                seen = True
            elif seen and type(child) is Node and child.tag == tag:
                return child
        return None

    # -- text -----------------------------------------------------------
    def strings(self):
        stack = [iter(self.children)] if self.tag not in NON_TEXT_ELEMENTS else []
        while stack:
            for child in stack[-1]:
                if type(child) is str:
                    yield child
                elif type(child) is Node:
                    if child.children and child.tag not in NON_TEXT_ELEMENTS:
                        stack.append(iter(child.children))
                        break
            else:
                stack.pop()

    def text(self) -> str:
        """All descendant text joined as it stands."""
        return "".join(self.strings())

    def tight_text(self) -> str:
        """Every text run stripped, empty runs dropped, joined with no separator."""
        return "".join(s.strip() for s in self.strings() if s.strip())


class _Comment:
    """Marks a comment so the text on either side stays two separate runs."""

    __slots__ = ()


_COMMENT = _Comment()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {}, None)
        self.stack = [self.root]
        self.open_count: dict[str, int] = {}

    def _element(self, tag, attrs):
        parent = self.stack[-1]
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        parent.children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)
            self.open_count[tag] = self.open_count.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        if not self.open_count.get(tag):
            return
        while len(self.stack) > 1:
            node = self.stack.pop()
            self.open_count[node.tag] -= 1
            if node.tag == tag:
                break

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and type(children[-1]) is str:
            children[-1] += data
        else:
            children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(_COMMENT)


def parse_html(html: str) -> Node:
    """Parse a whole page into a tree; never raises on malformed input."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
