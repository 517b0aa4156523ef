"""Brute-force versions of the jobs, in plain pandas and the standard library.

They read the same Parquet tables on one machine and follow the written rules
directly (recursion, dictionaries, sorting), so Spark's results can be checked
against something built a different way.
"""

from __future__ import annotations

import datetime as dt
import math
import xml.etree.ElementTree as ET

import pandas as pd
import pyarrow.parquet as pq

SPACE = " "


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.tz_convert("UTC").isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return pd.Timestamp(v).tz_convert("UTC").isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted((k, norm(x)) for k, x in v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in pdf[cols].itertuples(index=False, name=None)), key=repr)


def spark_rows(df, cols: list[str]) -> list[tuple]:
    """Rows of ``cols``, read by position (column names may differ only in case,
    which Spark would not resolve by name)."""
    if cols != df.columns:
        df = df.select(*cols)
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


# ---------------------------------------------------------------------------
# XML, by the written rules


def parse(text):
    if text is None or text == "":
        return None
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def post_order(elem, path=""):
    """(path, leading text) of every element, children before their parent."""
    for child in elem:
        yield from post_order(child, f"{path}_{child.tag}" if path else child.tag)
    yield path, elem.text


def path_map(text):
    """The rule as written: a dict built in post-order keeps the last value."""
    root = parse(text)
    return None if root is None else dict(post_order(root))


def decode(value):
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def utc_parts(ts: pd.Timestamp) -> tuple[int, int, int, int]:
    ts = ts.tz_convert("UTC") if ts.tzinfo else ts
    return ts.year, ts.month, ts.day, ts.hour


def book_records(data_dir: str) -> pd.DataFrame:
    msgs = load(data_dir, "topic_messages")
    msgs = msgs[msgs.topic == "catalog-books"].copy()
    maps = [path_map(decode(v)) for v in msgs.value]
    msgs["fields"] = maps
    msgs = msgs[[m is not None for m in maps]].copy()
    for col in ["title", "author_fname", "author_lname"]:
        msgs[col] = [m.get(col) for m in msgs.fields]
    return msgs


def strip_spaces(v):
    return None if v is None else v.strip(SPACE)


def clean_records_by_hour(data_dir: str) -> list[tuple]:
    recs = book_records(data_dir)
    first: dict[tuple, pd.Timestamp] = {}
    for t, f, l, ts in zip(recs.title, recs.author_fname, recs.author_lname, recs.timestamp):
        k = (t, f, l)
        if k not in first or ts < first[k]:
            first[k] = ts
    out = []
    for (t, f, l), ts in first.items():
        y, m, d, h = utc_parts(ts)
        out.append(
            (strip_spaces(t), strip_spaces(f), strip_spaces(l), norm(ts), y, m, d, h, dt.date(y, m, d).isoformat())
        )
    return sorted(out, key=repr)


def redelivered(data_dir: str) -> list[tuple]:
    recs = book_records(data_dir).drop_duplicates(["topic", "partition", "offset"])
    first: dict[tuple, tuple] = {}
    for r in recs.itertuples(index=False):
        k = (r.title, r.author_fname, r.author_lname)
        cand = (r.timestamp, r.partition, r.offset)
        if k not in first or cand < first[k]:
            first[k] = cand
    out = []
    for r in recs.itertuples(index=False):
        k = (r.title, r.author_fname, r.author_lname)
        f = first[k]
        if (r.timestamp, r.partition, r.offset) != f:
            out.append((r.topic, r.partition, r.offset, norm(r.timestamp), *k, f[1], f[2]))
    return sorted(out, key=repr)


def distinct_per_hour(data_dir: str) -> dict[tuple, int]:
    recs = book_records(data_dir)
    seen: dict[tuple, set] = {}
    for t, f, l, ts in zip(recs.title, recs.author_fname, recs.author_lname, recs.timestamp):
        seen.setdefault(utc_parts(ts), set()).add((t, f, l))
    return {k: len(v) for k, v in seen.items()}


def discover(texts) -> list[str]:
    names = set()
    for text in texts:
        m = path_map(text)
        if m is None:
            continue
        for k, v in m.items():
            if v is not None and v.strip(" \t\n\r") != "":
                names.add("_root_text" if k == "" else k)
    return sorted(names)


# ---------------------------------------------------------------------------
# Encoding, by the written rules


def esc(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def plain(x: float) -> str:
    r = repr(float(x))
    if "e" in r or "E" in r:
        from decimal import Decimal

        r = format(Decimal(r), "f")
        if "." not in r:
            r += ".0"
    return r


def forbidden(s: str) -> bool:
    return any(
        (ord(c) < 0x20 and c not in "\t\n\r") or c in "￾￿" for c in s
    )


def iso_utc(ts: pd.Timestamp) -> str:
    ts = ts.tz_convert("UTC")
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond:06d}Z"


def encode_catalog_row(r) -> str | None:
    parts = ["<book>", f"<book_id>{r.book_id}</book_id>"]

    def el(tag, v):
        if v is not None and not (isinstance(v, float) and math.isnan(v)):
            parts.append(f"<{tag}>{v}</{tag}>")

    el("title", None if r.title is None else esc(r.title))
    if r.author is not None:
        inner = ""
        for k in ("fname", "lname"):
            if r.author.get(k) is not None:
                inner += f"<{k}>{esc(r.author[k])}</{k}>"
        parts.append(f"<author>{inner}</author>")
    el("isbn", None if r.isbn is None else esc(r.isbn))
    if r.list_price is not None and not math.isnan(r.list_price):
        el("list_price", plain(r.list_price))
    el("currency", None if r.currency is None else esc(r.currency))
    if r.tags is not None:
        parts.append("<tags>" + "".join(f"<tag>{esc(t)}</tag>" for t in r.tags if t is not None) + "</tags>")
    if r.published is not None and not pd.isna(r.published):
        el("published", r.published.isoformat())
    el("updated_at", iso_utc(r.updated_at))
    parts.append("</book>")
    doc = "".join(parts)
    return None if forbidden(doc) else doc


def encode_catalog(data_dir: str) -> list[tuple]:
    cat = load(data_dir, "book_catalog")
    cat = cat.astype(object).where(cat.notna(), None)
    return sorted(((r.book_id, encode_catalog_row(r)) for r in cat.itertuples(index=False)), key=repr)
