"""XML document operators over whole columns.

A document is parsed once, into a struct of its path map and its error (see
:mod:`xmlzones.functions.udfs`); everything after that is built-in Spark:
projecting declared paths, exploding pairs, discovering the paths a table carries,
splitting good documents from bad ones.

Path-map rules: a key joins the tags from the root's child down to the element
with ``_``; the root's key is ``''``; a value is the element's leading text,
untrimmed, or null; the last element in post-order wins a shared key; namespaced
tags read ``{uri}local``; attributes and text after a child are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmlzones.functions import xmltree
from xmlzones.functions.udfs import normalize_xml, parse_xml
from xmlzones.operators.schemas import DeclaredField, type_from_name

FIELDS = "fields"
ERROR = "error"
ROOT_TEXT_COLUMN = "_root_text"

# White space as XML defines it; a value of only these is blank.
XML_WHITESPACE = " \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_path_map(
    df: DataFrame, text: Column | str, fields: str = FIELDS, error: str = ERROR, root: str | None = None
) -> DataFrame:
    """Add the path map of each document and the reason a document is not
    well-formed.  ``fields`` is null exactly when ``error`` is not.  ``root`` names
    a column for the root element's tag, if it is wanted."""
    parsed = "__parsed"
    columns = {fields: F.col(f"{parsed}.fields"), error: F.col(f"{parsed}.error")}
    if root is not None:
        columns[root] = F.col(f"{parsed}.root")
    return df.withColumn(parsed, parse_xml(_col(text))).withColumns(columns).drop(parsed)


def path_pairs(df: DataFrame, keep: list[str], fields: str = FIELDS) -> DataFrame:
    """Long form of path maps: one row per (kept columns, path, text).  Rows with
    a null map give no row."""
    return df.select(*keep, F.explode(fields).alias("path", "text"))


def is_blank(text: Column) -> Column:
    """True for null or for text that is empty after removing XML white space."""
    return F.coalesce(F.btrim(text, F.lit(XML_WHITESPACE)) == F.lit(""), F.lit(True))


def path_column_name(key: Column) -> Column:
    """The column name for a path key; the root's key becomes ``_root_text``."""
    return F.when(key == F.lit(""), F.lit(ROOT_TEXT_COLUMN)).otherwise(key)


def discover_paths(df: DataFrame, fields: str = FIELDS) -> DataFrame:
    """The columns a schemaless flatten makes: every path that carries non-blank
    text in at least one document, as one ``column`` per row.  Each task
    de-duplicates its own paths before the shuffle."""
    return (
        df.select(F.explode(fields).alias("key", "value"))
        .where(~is_blank(F.col("value")))
        .select(path_column_name(F.col("key")).alias("column"))
        .distinct()
    )


def collect_paths(paths: DataFrame) -> list[str]:
    """Bring discovered column names to the driver, sorted by code point."""
    return sorted(r.column for r in paths.toLocalIterator())


def check_storable(columns: list[str], taken: list[str] | None = None) -> None:
    """Raise when discovered columns cannot be stored together: Parquet columns
    that differ only in case collide under Spark's default resolution, and a path
    with one of the names in ``taken`` would be mixed up with the table's own column."""
    own = {t.lower() for t in taken or []}
    if mixed := [c for c in columns if c.lower() in own]:
        raise ValueError(f"element paths have names that the table itself uses: {mixed}")
    seen: dict[str, str] = {}
    clashes = []
    for c in columns:
        other = seen.setdefault(c.lower(), c)
        if other != c:
            clashes.append((other, c))
    if clashes:
        raise ValueError(f"element paths differ only in case and cannot be stored together: {clashes}")


def _key_of(column: str) -> str:
    """The path key a discovered column reads (``_root_text`` reads the root)."""
    return "" if column == ROOT_TEXT_COLUMN else column


def project_paths(df: DataFrame, columns: list[str], keep: list[str], fields: str = FIELDS) -> DataFrame:
    """One string column per path name, holding that path's text or null."""
    return df.select(*keep, *[F.col(fields).getItem(_key_of(c)).alias(c) for c in columns])


def project_declared(df: DataFrame, declared: list[DeclaredField], keep: list[str], fields: str = FIELDS) -> DataFrame:
    """Columns of a declared schema, named by joined path, in ordinal order, read
    as the declared type.  Keys match exactly (case and namespace included).  A
    text that does not read as the declared type gives null, as ``from_xml`` does
    in its permissive mode, rather than failing the job."""
    return df.select(
        *keep,
        *[F.col(fields).getItem(f.column).try_cast(type_from_name(f.data_type)).alias(f.column) for f in declared],
    )


def project_by_type(
    df: DataFrame, declared: Mapping[str, list[DeclaredField]], type_column: str, keep: list[str], fields: str = FIELDS
) -> DataFrame:
    """Like :func:`project_declared` for documents of several types in one table.

    ``declared`` has the fields of each value of ``type_column``.  The result has one
    column for each declared name, in the order of the types and of their fields; it
    holds a document's text only if the document's own type declares the name."""
    columns = []
    for f in merged_fields(declared):
        types = [name for name, own in declared.items() if f.column in {g.column for g in own}]
        text = F.when(F.col(type_column).isin(types), F.col(fields).getItem(f.column))
        columns.append(text.try_cast(type_from_name(f.data_type)).alias(f.column))
    return df.select(type_column, *columns, *keep)


def merged_fields(declared: Mapping[str, list[DeclaredField]]) -> list[DeclaredField]:
    """The fields of several declared schemas, each column once.  Raises if two
    schemas give a column different types."""
    merged: dict[str, DeclaredField] = {}
    for name, own in declared.items():
        for f in own:
            other = merged.setdefault(f.column, f)
            if type_from_name(other.data_type) != type_from_name(f.data_type):
                raise ValueError(f"{name} declares {f.column} as {f.data_type}, another schema as {other.data_type}")
    return list(merged.values())


def _case_sensitive(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` that tells columns apart by case."""
    session = spark.newSession()
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def flatten_inferred(
    spark: SparkSession,
    df: DataFrame,
    text: str,
    keep: list[str],
    work_dir: str,
    *,
    well_formed_only: bool = False,
    storable: bool = False,
    reserved: list[str] | None = None,
) -> DataFrame:
    """Flatten an XML column into one string column per discovered path.

    Discovery must see the whole table before any column is known, so documents
    are parsed once into a Parquet table under ``work_dir``; discovery and the
    projection both read that table instead of parsing again.  Null or malformed
    documents give nulls in every path column, or are left out with
    ``well_formed_only``.  With ``storable`` the job fails early when two paths
    differ only in case, as such columns cannot be written to one table, or when a
    path has a name in ``keep`` or ``reserved`` (columns added later).  Otherwise
    the result belongs to a case-sensitive session of its own, where they can."""
    parsed_path = f"{work_dir}/parsed"
    parsed = with_path_map(df.select(*keep, text), text)
    if well_formed_only:
        parsed = parsed.where(F.col(ERROR).isNull())
    parsed.select(*keep, FIELDS).write.mode("overwrite").parquet(parsed_path)
    parsed = (spark if storable else _case_sensitive(spark)).read.parquet(parsed_path)
    columns = collect_paths(discover_paths(parsed))
    if storable:
        check_storable(columns, [*keep, *(reserved or [])])
    return project_paths(parsed, columns, keep)


def with_normal_form(df: DataFrame, text: Column | str, xml: str = "xml", well_formed: str = "well_formed") -> DataFrame:
    """Add the normal form of each document and whether it is well-formed; the
    normal form is null for a document that is not."""
    parsed = "__normal"
    return (
        df.withColumn(parsed, normalize_xml(_col(text)))
        .withColumns({xml: F.col(f"{parsed}.xml"), well_formed: F.col(f"{parsed}.error").isNull()})
        .drop(parsed)
    )


def with_document_error(df: DataFrame, text: Column | str, error: str = ERROR) -> DataFrame:
    """Add why each document is not well-formed (null when it is)."""
    parsed = "__checked"
    return df.withColumn(parsed, parse_xml(_col(text))).withColumn(error, F.col(f"{parsed}.error")).drop(parsed)


ELEMENT_FIELDS = "element int, parent int, tag string, attributes map<string,string>, text string, tail string"
# Elements that a task hands back to Spark at once.
ELEMENTS_PER_BATCH = 20_000


def shred(df: DataFrame, key: str, text: str) -> DataFrame:
    """Every well-formed document as one row per element, without loss: ``key``, the
    element's place in document order (from 1), its parent's place (null for the root),
    tag, attributes, text before the first child and text after the element.

    Names with a namespace read ``{uri}local``; comments, processing instructions and
    namespace declarations are left out; empty texts are null.  Other documents give no row.
    :func:`rebuild` is the way back."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["element", "parent", "tag", "attributes", "text", "tail"]
        kinds = [pa.int32(), pa.int32(), pa.string(), pa.map_(pa.string(), pa.string()), pa.string(), pa.string()]

        def batch_of(source: pa.Array, places: list[int], rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays([source.take(pa.array(places)), *columns], names=["key", *names])

        for batch in batches:
            places, rows = [], []
            for i, document in enumerate(batch.column(1)):
                try:
                    root = xmltree.parse_document(document.as_py())
                except ValueError:
                    continue
                for number, parent, tag, attributes, before, after in xmltree.element_rows(root):
                    places.append(i)
                    rows.append((number, parent, tag, list(attributes.items()), before, after))
                    if len(rows) == ELEMENTS_PER_BATCH:
                        yield batch_of(batch.column(0), places, rows)
                        places, rows = [], []
            if rows:
                yield batch_of(batch.column(0), places, rows)

    plain = df.select(F.col(key).alias("key"), F.col(text).alias("document"))
    kind = plain.schema["key"].dataType.simpleString()
    return plain.mapInArrow(elements, f"key {kind}, {ELEMENT_FIELDS}").withColumnRenamed("key", key)


def rebuild(elements: DataFrame, key: str) -> DataFrame:
    """The documents that :func:`shred` took apart: ``key`` and ``xml``, in normal form.
    Keys must be distinct per document; all elements of one document meet in one row."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xml = [
                xmltree.normal_form(xmltree.from_element_rows(tuple(e.values()) for e in document.as_py()))
                for document in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(xml, pa.string())], names=["key", "xml"])

    names = [f.split()[0] for f in ELEMENT_FIELDS.split(", ")]
    # Maps can't be compared, so the elements are sorted by their number alone.
    by_number = lambda a, b: a["element"] - b["element"]
    whole = elements.groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_list(F.struct(*names)), by_number).alias("elements"))
    kind = whole.schema["key"].dataType.simpleString()
    return whole.mapInArrow(documents, f"key {kind}, xml string").withColumnRenamed("key", key)


def split_documents(checked: DataFrame, error: str = ERROR) -> tuple[DataFrame, DataFrame]:
    """Good and bad rows of a DataFrame that carries a document ``error`` column.

    Read ``checked`` from a written table (or cache it) first, so that the two
    halves do not each parse the documents again."""
    good = checked.where(F.col(error).isNull()).drop(error)
    bad = checked.where(F.col(error).isNotNull())
    return good, bad


# from_xml options that keep text as the path-map rules read it: surrounding
# white space kept, an empty element read as null, bad documents set to null.
FROM_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "nullValue": "", "mode": "PERMISSIVE"}


def declared_struct_ddl(declared: list[DeclaredField]) -> str:
    """The nested struct a declared schema describes, as DDL: fields sharing a
    parent become one struct, in ordinal order."""
    tree: dict = {}
    for f in sorted(declared, key=lambda f: f.ordinal):
        node = tree
        for part in f.parts[:-1]:
            node = node.setdefault(part, {})
        node[f.parts[-1]] = f.data_type

    def render(node: dict, nested: bool) -> str:
        sep = ": " if nested else " "
        items = []
        for name, child in node.items():
            quoted = "`" + name.replace("`", "``") + "`"
            kind = f"struct<{render(child, True)}>" if isinstance(child, dict) else child
            items.append(f"{quoted}{sep}{kind}")
        return ", ".join(items)

    return render(tree, False)


def flatten_declared_in_jvm(
    df: DataFrame, text: str, declared: list[DeclaredField], keep: list[str], corrupt_column: str | None = None
) -> DataFrame:
    """Declared columns read with Spark's built-in ``from_xml``, with no Python.

    The fast path for regular documents; it differs from the path-map rules on
    irregular ones: tag names match ignoring case, a default namespace is dropped,
    a repeated container keeps only its last copy, markup inside a string field
    is kept as text, and trailing junk or an undeclared prefix is accepted.  Use
    :func:`project_declared` over :func:`with_path_map` for the exact rules.
    With ``corrupt_column`` the text of a document the parser could not read is
    kept in that column (null otherwise), so such rows can be set aside."""
    ddl = declared_struct_ddl(declared)
    options = dict(FROM_XML_OPTIONS)
    if corrupt_column:
        ddl = f"{ddl}, `{corrupt_column}` string"
        options["columnNameOfCorruptRecord"] = corrupt_column
    doc = F.from_xml(F.col(text), ddl, options)
    parsed = df.select(*keep, doc.alias("__doc"))
    cols = []
    for f in declared:
        c = F.col("__doc")
        for part in f.parts:
            c = c.getField(part)
        cols.append(c.alias(f.column))
    if corrupt_column:
        cols.append(F.col("__doc").getField(corrupt_column).alias(corrupt_column))
    return parsed.select(*keep, *cols)
