"""A small HTML tree builder and selector matcher for per-page extraction.

Pages are parsed inside Spark tasks (see ``grimoire.operators.pages``), one
page at a time, so this module only has to be correct and cheap for a single
document.  It follows the parts of the HTML5 tree-construction rules that
decide element nesting on real-world crawl pages:

* void elements (``<br>``, ``<img>`` ...) never take children;
* a block-level start tag closes an open ``<p>``; ``</p>`` with no open
  paragraph creates an empty one;
* ``<li>``, ``<dd>``, ``<dt>`` and headings close their open siblings;
* an end tag closes the nearest open element of that name unless a block
  element stands in between, in which case it is ignored;
* a formatting element such as ``<b>`` that closed with the block around it,
  not by its end tag, opens again around what follows;
* every page has an ``<html>`` and a ``<body>`` element, whose attributes may
  come from tags anywhere in it; ``<head>`` is transparent;
* in attributes, ``&copy=2`` and ``&copyx`` stay as written;
* script, style and template content and comments contribute no text.

Character references are decoded by the standard-library tokenizer.
"""

from __future__ import annotations

import re
from html.entities import html5
from html.parser import HTMLParser

# Elements that never have children (HTML Living Standard, "void elements").
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open <p> first (HTML tree construction, "in body").
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer header hgroup main menu nav ol p search section "
    "summary ul h1 h2 h3 h4 h5 h6 pre listing form table hr xmp plaintext li dd dt".split()
)

# Elements an unmatched end tag may not close across ("special" elements).
SPECIAL_ELEMENTS = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br "
    "button caption center col colgroup dd details dir div dl dt embed fieldset "
    "figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html iframe img input keygen li link listing main marquee menu meta "
    "nav noembed noframes noscript object ol p param plaintext pre script search "
    "section select source style summary table tbody td template textarea tfoot th "
    "thead title tr track ul wbr xmp".split()
)

# Elements that open again after their block ("formatting" elements).
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())

# Elements inside which formatting from outside does not open again.
FORMATTING_BARRIERS = frozenset("applet caption marquee object td template th".split())

# Start tags, beside those that close a paragraph, before which nothing opens again.
LEAVES_FORMATTING = frozenset(
    "base basefont bgsound caption col colgroup iframe link meta noembed noframes noscript param rp rt "
    "script source style tbody td template textarea tfoot th thead title tr track".split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TRANSPARENT = frozenset(("html", "head", "body"))
NO_TEXT = frozenset(("script", "style", "template"))
RAW_TEXT = frozenset("script style textarea title".split())
ASCII_WHITE_SPACE = re.compile("[ \t\n\f\r]+")

NAMED_REFERENCE = re.compile("&([A-Za-z][A-Za-z0-9]*)([;=]?)")


def _keep_ambiguous(reference: re.Match) -> str:
    """Escape the ampersand of what is no character reference inside an attribute."""
    name, end = reference.groups()
    decoded = end != "=" and name + end in html5
    return reference[0] if decoded else "&amp;" + reference[0][1:]


class _TagAttributes(HTMLParser):
    """Attributes of a single start tag."""

    found: list = []

    def handle_starttag(self, tag, attrs):
        self.found = attrs


class Element:
    """An element node; children are ``Element``, ``str`` (text) or ``Comment``."""

    __slots__ = ("tag", "classes", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.children = []
        self.parent = parent
        self.set_attributes(attrs)

    def set_attributes(self, attrs) -> None:
        self.attrs = attrs
        cls = attrs.get("class")
        self.classes = frozenset(filter(None, ASCII_WHITE_SPACE.split(cls))) if cls else frozenset()

    def text(self) -> str:
        """Text content of the element, in document order."""
        out: list[str] = []
        _collect_text(self, out)
        return "".join(out)

    def element_children(self):
        return [c for c in self.children if isinstance(c, Element)]


class Comment:
    __slots__ = ("data",)

    def __init__(self, data):
        self.data = data


def _collect_text(node: Element, out: list) -> None:
    if node.tag in NO_TEXT:
        return
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                out.append(child)
            elif isinstance(child, Element):
                if child.tag not in NO_TEXT:
                    stack.append(iter(child.children))
                    break
        else:
            stack.pop()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]
        for tag in ("html", "body"):
            self.open.append(self._insert(tag, {}))
        self.outer = {el.tag: el for el in self.open[1:]}
        # Formatting elements without an end tag so far; None stands for a barrier.
        self.formatting: list[Element | None] = []

    # -- helpers -----------------------------------------------------------
    def _current(self) -> Element:
        return self.open[-1]

    def _has_open(self, tag: str, stop=SPECIAL_ELEMENTS) -> int:
        """Index of the nearest open ``tag`` not hidden by a special element, or -1."""
        for i in range(len(self.open) - 1, 0, -1):
            t = self.open[i].tag
            if t == tag:
                return i
            if t in stop:
                return -1
        return -1

    def _pop_to(self, index: int) -> None:
        del self.open[index:]

    def _close_paragraph(self) -> None:
        i = self._has_open("p", stop=_BUTTON_SCOPE)
        if i > 0:
            self._pop_to(i)

    def _insert(self, tag, attrs) -> Element:
        parent = self._current()
        el = Element(tag, attrs, parent)
        parent.children.append(el)
        return el

    def _reopen_formatting(self) -> None:
        """Open the formatting elements again that closed with the block around them."""
        at = len(self.formatting)
        while at and self.formatting[at - 1] is not None and self.formatting[at - 1] not in self.open:
            at -= 1
        for i in range(at, len(self.formatting)):
            self.formatting[i] = self._insert(self.formatting[i].tag, self.formatting[i].attrs)
            self.open.append(self.formatting[i])

    def _formatting_inside(self) -> int:
        """Where the formatting elements inside the innermost barrier begin."""
        return max((i + 1 for i, el in enumerate(self.formatting) if el is None), default=0)

    def _remember_formatting(self, el: Element) -> None:
        alike = [i for i in range(self._formatting_inside(), len(self.formatting))
                 if (self.formatting[i].tag, self.formatting[i].attrs) == (el.tag, el.attrs)]
        if len(alike) == 3:  # of equal ones, three open again at most
            del self.formatting[alike[0]]
        self.formatting.append(el)

    def _end_formatting(self, tag: str) -> bool:
        """Close the last formatting element ``tag`` for good; False if there is none."""
        inside = range(len(self.formatting) - 1, self._formatting_inside() - 1, -1)
        found = next((i for i in inside if self.formatting[i].tag == tag), None)
        if found is None:
            return False
        el = self.formatting.pop(found)
        if el in self.open:
            at = self.open.index(el)
            if not any(inner.tag in SPECIAL_ELEMENTS for inner in self.open[at:]):
                self._pop_to(at)
        return True

    # -- tokenizer callbacks ----------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag == "head":
            return
        written = self.get_starttag_text() or ""
        if "&" in written and (kept := NAMED_REFERENCE.sub(_keep_ambiguous, written)) != written:
            single = _TagAttributes()
            single.feed(kept)
            attrs = single.found
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        if tag in self.outer:
            self.outer[tag].set_attributes(amap | self.outer[tag].attrs)
            return
        if tag in CLOSES_PARAGRAPH:
            self._close_paragraph()
        if tag == "li":
            self._close_list_item(("li",), ("ul", "ol"))
        elif tag in ("dd", "dt"):
            self._close_list_item(("dd", "dt"), ("dl",))
        elif tag in HEADINGS and self._current().tag in HEADINGS:
            self.open.pop()
        if tag == "a":
            self._end_formatting(tag)  # links do not nest
        if tag not in CLOSES_PARAGRAPH and tag not in LEAVES_FORMATTING:
            self._reopen_formatting()
        el = self._insert(tag, amap)
        if tag not in VOID_ELEMENTS:
            self.open.append(el)
        if tag in FORMATTING:
            self._remember_formatting(el)
        elif tag in FORMATTING_BARRIERS:
            self.formatting.append(None)

    def handle_startendtag(self, tag, attrs):
        # "<div/>" is a start tag in HTML; the slash only matters on void elements.
        self.handle_starttag(tag, attrs)

    def _close_list_item(self, names, containers):
        for i in range(len(self.open) - 1, 0, -1):
            t = self.open[i].tag
            if t in names:
                self._pop_to(i)
                return
            if t in containers or (t in SPECIAL_ELEMENTS and t not in ("address", "div", "p")):
                return

    def handle_endtag(self, tag):
        if tag in TRANSPARENT:
            return
        if tag == "p":
            i = self._has_open("p", stop=_BUTTON_SCOPE)
            if i < 0:
                self._insert("p", {})
                return
            self._pop_to(i)
            return
        if tag == "br":
            self._insert("br", {})
            return
        if tag in VOID_ELEMENTS or (tag in FORMATTING and self._end_formatting(tag)):
            return
        if tag in SPECIAL_ELEMENTS:
            i = self._has_open(tag, stop=_DEFAULT_SCOPE)
            if i > 0 and tag in FORMATTING_BARRIERS and None in self.formatting:
                del self.formatting[self._formatting_inside() - 1 :]
        else:
            i = self._has_open(tag)
        if i > 0:
            self._pop_to(i)

    def handle_data(self, data):
        if not data:
            return
        if self.formatting and self._current().tag not in RAW_TEXT:
            self._reopen_formatting()
        children = self._current().children
        if children and isinstance(children[-1], str):
            children[-1] = children[-1] + data
        else:
            children.append(data)

    def handle_comment(self, data):
        self._current().children.append(Comment(data))


# Scope boundaries (HTML tree construction, "has an element in scope").
_DEFAULT_SCOPE = frozenset(
    "applet caption html table td th marquee object template".split()
)
_BUTTON_SCOPE = _DEFAULT_SCOPE | {"button"}


def parse(html: str) -> Element:
    """Parse a document and return its root node."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def iter_elements(root: Element):
    """All elements below ``root`` in document order (pre-order)."""
    stack = [iter(root.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Element):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


# -- selectors --------------------------------------------------------------

def compile_selector(selector: str):
    """Compile a descendant selector such as ``.SpellDiv .SPDet`` or ``article h1``.

    Supported: type selectors, class selectors, ``#id``, ``*`` and compounds of
    them (``div.SPDesc``), joined by the descendant combinator (white space).
    Returns a list of ``(tag or None, classes, id or None)`` from left to right.
    """
    parts = []
    for token in selector.split():
        tag = None
        classes = []
        ident = None
        buf = ""
        kind = "tag"
        for ch in token + "\0":
            if ch in ".#\0":
                if kind == "tag" and buf and buf != "*":
                    tag = buf.lower()
                elif kind == "class" and buf:
                    classes.append(buf)
                elif kind == "id" and buf:
                    ident = buf
                elif kind != "tag" or (buf and buf != "*"):
                    raise ValueError(f"unsupported selector: {selector!r}")
                kind = "class" if ch == "." else "id"
                buf = ""
            else:
                buf += ch
        parts.append((tag, frozenset(classes), ident))
    if not parts:
        raise ValueError("empty selector")
    return parts


def _matches(el: Element, compound) -> bool:
    tag, classes, ident = compound
    if tag is not None and el.tag != tag:
        return False
    if classes and not classes <= el.classes:
        return False
    if ident is not None and el.attrs.get("id") != ident:
        return False
    return True


def matches(el: Element, compiled) -> bool:
    """True when ``el`` matches the compiled descendant selector."""
    if not _matches(el, compiled[-1]):
        return False
    k = len(compiled) - 2
    node = el.parent
    while k >= 0 and node is not None:
        if node.tag != "#document" and _matches(node, compiled[k]):
            k -= 1
        node = node.parent
    return k < 0


def select(root: Element, compiled) -> list:
    """Elements matching ``compiled`` in document order, each once."""
    return [el for el in iter_elements(root) if matches(el, compiled)]


def select_text(html, selector) -> str:
    """Concatenated text content of all elements matching ``selector``."""
    if html is None:
        return ""
    compiled = compile_selector(selector) if isinstance(selector, str) else selector
    return "".join(el.text() for el in select(parse(html), compiled))
