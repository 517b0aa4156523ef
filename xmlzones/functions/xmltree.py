"""Per-document XML helpers.

These are the small pieces of Python that run inside Arrow-batched UDFs: parse one
document with the standard library's expat-based ElementTree, then either walk it
into a path map or write it back out in one normal form.  Spark decides where and
how often they run; nothing here touches a DataFrame.

Well-formed means XML 1.0 with namespaces: one root element, only white space,
comments or processing instructions after it, every prefix declared, internal DTD
entities expanded.  External entities are never fetched.  Null or empty text is not
well-formed.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator

# Separator between the tags of an element path, and the key given to the root.
PATH_SEPARATOR = "_"
ROOT_KEY = ""

# The namespace that the prefix ``xml`` always stands for.
XML_NAMESPACE = "http://www.w3.org/XML/1998/namespace"
_IN_TEXT = str.maketrans({"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"})
_IN_ATTRIBUTE = _IN_TEXT | str.maketrans({'"': "&quot;", "\n": "&#10;", "\t": "&#09;"})


def parse_document(text: str | None) -> ET.Element:
    """Parse one document, raising ``ValueError`` when it is not well-formed."""
    if text is None:
        raise ValueError("null document")
    if text == "":
        raise ValueError("empty document")
    try:
        return ET.fromstring(text)
    except ET.ParseError as exc:
        raise ValueError(f"not well-formed: {exc}") from None


def path_map(root: ET.Element, sep: str = PATH_SEPARATOR) -> dict[str, str | None]:
    """Map every element path below ``root`` to the element's leading text.

    A key joins the tags from the root's child down to the element; the root's own
    key is ``''``.  The value is the text before the element's first child (entities
    and CDATA resolved, white space kept) or None.  When several elements share a
    key, the last one in post-order (children before their parent, siblings in
    document order) wins.  The walk uses an explicit stack, so deep documents do not
    hit Python's recursion limit.
    """
    fields: dict[str, str | None] = {}
    stack: list[tuple[ET.Element, str, bool]] = [(root, ROOT_KEY, False)]
    while stack:
        elem, key, children_done = stack.pop()
        if children_done:
            fields[key] = elem.text
            continue
        stack.append((elem, key, True))
        for child in reversed(elem):
            child_key = f"{key}{sep}{child.tag}" if key else child.tag
            stack.append((child, child_key, False))
    return fields


def _prefixes(root: ET.Element) -> dict[str, str]:
    """``ns0``, ``ns1``, ... for the document's namespaces, in the order they occur."""
    found: dict[str, str] = {}
    for elem in root.iter():
        for name in (elem.tag, *elem.attrib):
            if name[0] == "{":
                uri = name[1:].rpartition("}")[0]
                if uri != XML_NAMESPACE:
                    found.setdefault(uri, f"ns{len(found)}")
    return found


def normal_form(root: ET.Element) -> str:
    """Serialise a parsed document in one normal form.

    Declaration, DOCTYPE, comments and processing instructions are gone after
    parsing; text is escaped, attributes are double-quoted in document order, empty
    elements are written ``<t />`` and namespaces get generated ``ns0``, ``ns1``, ...
    prefixes declared on the root.  A carriage return is written ``&#13;``, since a
    parser reads a plain one as a newline.  Normalising the result again returns it.
    The walk uses an explicit stack, as ``path_map`` does.
    """
    prefixes = _prefixes(root)
    known = {**prefixes, XML_NAMESPACE: "xml"}

    def named(name: str) -> str:
        if name[0] != "{":
            return name
        uri, _, local = name[1:].rpartition("}")
        return f"{known[uri]}:{local}"

    declared = [(f"xmlns:{p}", uri) for uri, p in sorted(prefixes.items(), key=lambda x: x[1])]
    out: list[str] = []
    stack: list[ET.Element | str] = [root]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
            continue
        tag = named(item.tag)
        attributes = [(named(k), v) for k, v in item.attrib.items()]
        if item is root:
            attributes = declared + attributes
        opening = "".join([f"<{tag}", *[f' {k}="{v.translate(_IN_ATTRIBUTE)}"' for k, v in attributes]])
        tail = item.tail.translate(_IN_TEXT) if item.tail else ""
        if not item.text and not len(item):
            out.append(f"{opening} />{tail}")
            continue
        out.append(f"{opening}>{(item.text or '').translate(_IN_TEXT)}")
        stack.append(f"</{tag}>{tail}")
        stack.extend(reversed(item))
    return "".join(out)


def element_rows(root: ET.Element) -> Iterator[tuple]:
    """The document's elements in document order: (element, parent, tag, attributes,
    text, tail), where ``element`` counts from 1 and the root has no parent.  Empty
    texts are None."""
    stack: list[tuple[ET.Element, int | None]] = [(root, None)]
    number = 0
    while stack:
        elem, parent = stack.pop()
        number += 1
        yield number, parent, elem.tag, dict(elem.attrib), elem.text or None, elem.tail or None
        stack.extend((child, number) for child in reversed(elem))


def from_element_rows(rows: Iterable[tuple]) -> ET.Element:
    """The document whose :func:`element_rows` these are, in that order."""
    made: dict[int | None, ET.Element] = {}
    for number, parent, tag, attributes, text, tail in rows:
        elem = ET.Element(tag, dict(attributes)) if parent is None else ET.SubElement(made[parent], tag, dict(attributes))
        elem.text, elem.tail = text, tail
        made[number] = elem
    return made[1]


def root_fields_error(text: str | None) -> tuple[str | None, dict[str, str | None] | None, str | None]:
    """Root tag and path map of a document, or the reason it is not well-formed."""
    try:
        root = parse_document(text)
        return root.tag, path_map(root), None
    except ValueError as exc:
        return None, None, str(exc)


def fields_or_error(text: str | None) -> tuple[dict[str, str | None] | None, str | None]:
    """Path map of a document, or the reason it is not well-formed."""
    return root_fields_error(text)[1:]


def normal_form_or_error(text: str | None) -> tuple[str | None, str | None]:
    """Normal form of a document, or the reason it is not well-formed."""
    try:
        return normal_form(parse_document(text)), None
    except ValueError as exc:
        return None, str(exc)
