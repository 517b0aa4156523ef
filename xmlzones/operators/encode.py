"""Encode table rows as compact XML documents, with built-in string functions.

No declaration, no white space between elements, no final newline.  Text is
escaped (``&``, ``<``, ``>``) and never trimmed; a null value has no element.  A
document holding a character that XML 1.0 forbids comes out null, so callers can
route such rows to a reject output.

Values are written by type: strings as they are, integers in decimal, doubles as
plain shortest round-trip decimals, dates as ``yyyy-MM-dd``, timestamps as
``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, structs as nested elements, arrays as one
child element per item.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlzones.functions.columns import (
    has_forbidden_xml_chars,
    plain_decimal,
    utc_iso_micros,
    with_plain_decimal,
    xml_escape,
)
from xmlzones.operators.schemas import DeclaredField


def element(tag: str, inner: Column) -> Column:
    """``<tag>inner</tag>``, or null when ``inner`` is null."""
    return F.concat(F.lit(f"<{tag}>"), inner, F.lit(f"</{tag}>"))


def text_of(value: Column, data_type: T.DataType) -> Column:
    """The element text for a scalar value of the given type (escaped)."""
    if isinstance(data_type, T.StringType):
        return xml_escape(value)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return plain_decimal(value.cast("double"))
    if isinstance(data_type, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    if isinstance(data_type, T.TimestampType):
        return utc_iso_micros(value)
    if isinstance(data_type, T.BooleanType):
        return F.when(value, F.lit("true")).when(~value, F.lit("false"))
    return xml_escape(value.cast("string"))


def _item_tag(tag: str) -> str:
    return tag[:-1] if tag.endswith("s") and len(tag) > 1 else "item"


def encode_value(tag: str, value: Column, data_type: T.DataType, item_tags: Mapping[str, str]) -> Column:
    """One element for a value of any supported type; null when the value is."""
    if isinstance(data_type, T.StructType):
        inner = F.concat_ws(
            "",
            *[encode_value(f.name, value.getField(f.name), f.dataType, item_tags) for f in data_type.fields],
        )
        return F.when(value.isNotNull(), element(tag, inner))
    if isinstance(data_type, T.ArrayType):
        child = item_tags.get(tag, _item_tag(tag))
        items = F.transform(value, lambda x: encode_value(child, x, data_type.elementType, item_tags))
        return F.when(value.isNotNull(), element(tag, F.array_join(items, "")))
    return F.when(value.isNotNull(), element(tag, text_of(value, data_type)))


def reject_forbidden(xml: Column) -> Column:
    """Null for a document holding a character XML 1.0 forbids."""
    return F.when(~has_forbidden_xml_chars(xml), xml)


def encode_rows(df: DataFrame, root: str, columns: list[str] | None = None, item_tags: Mapping[str, str] | None = None) -> Column:
    """A ``<root>`` document per row with one element per non-null column, in
    column order.  Array items take the singular of the array's tag unless
    ``item_tags`` names them.  See :func:`with_encoded_rows` for large tables."""
    names = columns if columns is not None else df.columns
    fields = {f.name: f for f in df.schema.fields}
    parts = [encode_value(n, F.col(f"`{n}`"), fields[n].dataType, item_tags or {}) for n in names]
    return reject_forbidden(element(root, F.concat_ws("", *parts)))


def with_encoded_rows(
    df: DataFrame,
    root: str,
    out: str = "xml",
    columns: list[str] | None = None,
    item_tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``out``, the document :func:`encode_rows` builds, with the text of
    top-level double columns computed in projections of their own first.  The
    result is the same; the generated code stays small."""
    names = columns if columns is not None else df.columns
    fields = {f.name: f for f in df.schema.fields}
    staged = df
    texts: dict[str, str] = {}
    for n in names:
        if isinstance(fields[n].dataType, (T.DoubleType, T.FloatType)):
            texts[n] = f"__{n}_text"
            staged = with_plain_decimal(staged, n, texts[n])
    parts = []
    for n in names:
        value = F.col(f"`{n}`")
        if n in texts:
            parts.append(F.when(value.isNotNull(), element(n, F.col(f"`{texts[n]}`"))))
        else:
            parts.append(encode_value(n, value, fields[n].dataType, item_tags or {}))
    xml = reject_forbidden(element(root, F.concat_ws("", *parts)))
    return staged.withColumn(out, xml).drop(*texts.values())


def encode_declared(df: DataFrame, root: str, declared: list[DeclaredField]) -> Column:
    """A ``<root>`` document per row following a declared schema.

    Each field's value is read from the column named by its path parts joined by
    ``_`` and written under its path; fields that share a parent go inside one
    element of that name, in ordinal order.  A parent with no non-null field is
    omitted."""
    tree: dict = {}
    for f in sorted(declared, key=lambda f: f.ordinal):
        node = tree
        for part in f.parts[:-1]:
            node = node.setdefault(part, {})
        node[f.parts[-1]] = f
    types = {f.name: f.dataType for f in df.schema.fields}

    def build(node: dict) -> list[tuple[Column, Column]]:
        out = []
        for tag, child in node.items():
            if isinstance(child, DeclaredField):
                value = F.col(f"`{child.column}`")
                out.append((value.isNotNull(), encode_value(tag, value, types[child.column], {})))
            else:
                kids = build(child)
                present = F.lit(False)
                for p, _ in kids:
                    present = present | p
                out.append((present, F.when(present, element(tag, F.concat_ws("", *[e for _, e in kids])))))
        return out

    body = F.concat_ws("", *[e for _, e in build(tree)])
    return reject_forbidden(element(root, body))
