"""Raw fields of one spell page, read with the page rules of the crawler.

A spell page holds a ``SpellDiv`` block with

* ``heading`` elements (the first names the spell; mythic variants add more),
* ``SPDet`` detail lines whose *element children* (mostly ``<b>`` labels) are
  counted from 0 across all lines: the text node right after child 1 is the
  level text and the one right after child 3 the component text,
* ``SPDesc`` description blocks (matched anywhere in the page).

``read_spell_page`` parses a page once and returns every raw string the
record, status, layout and link jobs need; typing the strings is left to
native Spark expressions (``grimoire.functions.fields``).
"""

from __future__ import annotations

import re

from .markup import NO_TEXT, Element, iter_elements, parse

SPELL_BLOCK = "SpellDiv"
HEADING = "heading"
DETAIL = "SPDet"
DESCRIPTION = "SPDesc"

# Positions of the detail children whose following text holds the level and
# the component list.
LEVEL_CHILD = 1
COMPONENTS_CHILD = 3
MIN_DETAIL_CHILDREN = 4

# What the bold labels of detail lines say, and white space as Unicode defines it.
LABELS = (
    "School", "Level", "Casting Time", "Components", "Range", "Duration", "Saving Throw", "Spell Resistance",
)
WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"

STATUS_EMPTY = "empty"
STATUS_MALFORMED = "malformed"
STATUS_OK = "ok"

# Output fields, in order; all strings except the three arrays and the count.
FIELDS = (
    "status",
    "name",
    "level_text",
    "components_text",
    "label_1",
    "label_3",
    "details_text",
    "description",
    "headings",
    "detail_children",
    "links",
)


def _text_after(node: Element) -> str:
    siblings = node.parent.children
    idx = next(i for i, c in enumerate(siblings) if c is node)
    if idx + 1 < len(siblings) and isinstance(siblings[idx + 1], str):
        return siblings[idx + 1]
    return ""


def read_spell_page(html):
    """Return the tuple of ``FIELDS`` for one page (``html`` may be None)."""
    if html is None:
        return (STATUS_EMPTY, None, None, None, None, None, "", "", [], 0, [])
    return page_fields(parse(html))


def page_fields(root: Element) -> tuple:
    """``FIELDS`` of a parsed page."""
    headings: list[Element] = []
    details: list[Element] = []
    descriptions: list[Element] = []
    links: list[str] = []
    # Depth-first walk carrying (inside a SpellDiv, inside an SPDesc).
    stack = [(iter(root.children), False, False)]
    while stack:
        it, in_block, in_desc = stack[-1]
        for child in it:
            if not isinstance(child, Element):
                continue
            cls = child.classes
            if in_block:
                if HEADING in cls:
                    headings.append(child)
                if DETAIL in cls:
                    details.append(child)
            if DESCRIPTION in cls:
                descriptions.append(child)
            if in_desc and child.tag == "a" and "href" in child.attrs:
                links.append(child.attrs["href"])
            stack.append(
                (iter(child.children), in_block or SPELL_BLOCK in cls, in_desc or DESCRIPTION in cls)
            )
            break
        else:
            stack.pop()

    heading_texts = [h.text() for h in headings]
    children = [c for d in details for c in d.children if isinstance(c, Element)]
    details_text = "".join(d.text() for d in details)
    description = "".join(d.text() for d in descriptions)

    first_child = None
    for h in headings:
        for c in h.children:
            if isinstance(c, Element):
                first_child = c
                break
        if first_child is not None:
            break

    if "".join(heading_texts) == "":
        status = STATUS_EMPTY
    elif first_child is None or len(children) < MIN_DETAIL_CHILDREN:
        status = STATUS_MALFORMED
    else:
        status = STATUS_OK

    name = None
    if first_child is not None and first_child.children:
        node = first_child.children[0]
        name = node.text() if isinstance(node, Element) else node if isinstance(node, str) else None

    def label(i):
        return children[i].text() if i < len(children) else None

    def after(i):
        return _text_after(children[i]) if i < len(children) else None

    return (
        status,
        name,
        after(LEVEL_CHILD),
        after(COMPONENTS_CHILD),
        label(LEVEL_CHILD),
        label(COMPONENTS_CHILD),
        details_text,
        description,
        heading_texts,
        len(children),
        links,
    )


def heading_name(heading: Element) -> str | None:
    """The text of the first child node of a heading's first element child; None if there is none."""
    first = next((c for c in heading.children if isinstance(c, Element)), None)
    node = first.children[0] if first is not None and first.children else None
    return node.text() if isinstance(node, Element) else node if isinstance(node, str) else None


def read_spells(html):
    """The record fields of a page, and the names and descriptions of all its spells, in document order.

    Every heading with text is a spell.  A description belongs to the last such
    heading before it, or to the first one if none comes before.
    """
    if html is None:
        return (*read_spell_page(None), [], [])
    root = parse(html)
    names: list[str | None] = []
    texts: list[list[str]] = [[]]
    stack = [(iter(root.children), False)]
    while stack:
        children, in_block = stack[-1]
        for child in children:
            if not isinstance(child, Element):
                continue
            if DESCRIPTION in child.classes:
                texts[-1].append(child.text())
            if in_block and HEADING in child.classes and child.text() != "":
                if names:
                    texts.append([])
                names.append(heading_name(child))
            stack.append((iter(child.children), in_block or SPELL_BLOCK in child.classes))
            break
        else:
            stack.pop()
    return (*page_fields(root), names, ["".join(t) for t in texts[: len(names)]])


def read_links(html):
    """The address that a page sets as the base of its links, if any, and the different targets of its links."""
    if html is None:
        return (None, [])
    linked = [e for e in iter_elements(parse(html)) if e.tag in ("a", "base") and "href" in e.attrs]
    base = next((e.attrs["href"] for e in linked if e.tag == "base"), None)
    return (base, list(dict.fromkeys(e.attrs["href"] or "" for e in linked if e.tag == "a")))


def read_detail_sheet(html):
    """Status, name, and the value of each of ``LABELS`` on a page; None for a label that it lacks."""
    if html is None:
        return (STATUS_EMPTY, None, *[None] * len(LABELS))
    root = parse(html)
    fields, found = page_fields(root), labelled_values(root)
    return (*fields[:2], *[found.get(label) for label in LABELS])


def trimmed(text: str) -> str:
    return re.sub(f"^{WHITE_SPACE}|{WHITE_SPACE}$", "", text)


def labelled_values(root: Element) -> dict[str, str]:
    """What follows each bold label in the detail lines, up to the next label or the end of the line.

    The first occurrence of a label counts.  Other bold text belongs to values.
    """
    values: dict[str, list[str]] = {}
    reading: list[str] = []  # texts of the label read last
    label_line = -1  # the detail line that it stands in; -1 once that has ended
    lines: list[int] = []  # depths of the open detail lines
    stack = [(iter(root.children), False)]
    while stack:
        children, in_block = stack[-1]
        for child in children:
            if isinstance(child, str) and label_line >= 0:
                reading.append(child)
            if not isinstance(child, Element) or child.tag in NO_TEXT:
                continue
            if lines and child.tag == "b" and (label := trimmed(child.text())) in LABELS:
                reading, label_line = [], lines[-1]
                values.setdefault(label, reading)
                continue
            if in_block and DETAIL in child.classes:
                lines.append(len(stack))
            stack.append((iter(child.children), in_block or SPELL_BLOCK in child.classes))
            break
        else:
            stack.pop()
            if lines and lines[-1] == len(stack):
                label_line = -1 if label_line == lines.pop() else label_line
    return {label: re.sub(" ?;$", "", re.sub(WHITE_SPACE, " ", trimmed("".join(texts)))) for label, texts in values.items()}
