"""Document jobs checked against the brute-force rules on whole tables."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import brute_force as bf
from pyspark.sql import functions as F

from xmlzones import jobs
from xmlzones.operators import documents


def test_path_map_matches_rules(spark, table_dir):
    docs = bf.load(table_dir, "outbound_xml")
    expected = sorted(((d, bf.norm(bf.path_map(x))) for d, x in zip(docs.doc_id, docs.xml_content)), key=repr)
    got = bf.spark_rows(jobs.xml_path_map(spark, table_dir), ["doc_id", "fields"])
    assert got == expected


def test_path_pairs_are_the_map_in_long_form(spark, table_dir):
    docs = bf.load(table_dir, "outbound_xml")
    expected = []
    for d, x in zip(docs.doc_id, docs.xml_content):
        m = bf.path_map(x)
        for k, v in (m or {}).items():
            expected.append((d, k, v))
    got = bf.spark_rows(jobs.xml_path_pairs(spark, table_dir), ["doc_id", "path", "text"])
    assert got == sorted(expected, key=repr)


def test_discovered_paths_and_wide_table(spark, table_dir):
    docs = bf.load(table_dir, "outbound_xml")
    names = bf.discover(docs.xml_content)
    assert sorted(r.column for r in jobs.discover_paths(spark, table_dir).collect()) == names
    wide = jobs.flatten_inferred(spark, table_dir)
    assert wide.columns == ["doc_id", "created_at", *names]
    expected = []
    for d, c, x in zip(docs.doc_id, docs.created_at, docs.xml_content):
        m = bf.path_map(x) or {}
        expected.append((d, bf.norm(c), *[m.get("" if n == "_root_text" else n) for n in names]))
    assert bf.spark_rows(wide, wide.columns) == sorted(expected, key=repr)


def test_flatten_declared_takes_exact_keys(spark, table_dir):
    cols = ["id", "title", "author_fname", "author_lname", "isbn"]
    docs = bf.load(table_dir, "outbound_xml")
    expected = []
    for d, c, x in zip(docs.doc_id, docs.created_at, docs.xml_content):
        m = bf.path_map(x) or {}
        expected.append((d, bf.norm(c), *[m.get(k) for k in cols]))
    got = jobs.flatten_declared(spark, table_dir)
    assert got.columns == ["doc_id", "created_at", *cols]
    assert bf.spark_rows(got, got.columns) == sorted(expected, key=repr)


def test_normal_form_and_quarantine(spark, table_dir):
    docs = bf.load(table_dir, "outbound_xml")
    expected, bad = [], []
    for d, x in zip(docs.doc_id, docs.xml_content):
        root = bf.parse(x)
        expected.append((d, None if root is None else ET.tostring(root, encoding="unicode"), root is not None))
        if root is None:
            bad.append((d, x))
    got = jobs.normalize_xml(spark, table_dir)
    assert bf.spark_rows(got, ["doc_id", "xml", "well_formed"]) == sorted(expected, key=repr)
    quarantined = jobs.quarantine_documents(spark, table_dir)
    assert bf.spark_rows(quarantined, ["doc_id", "xml_content"]) == sorted(bad, key=repr)
    assert quarantined.where(F.col("error").isNull()).count() == 0


def test_parse_runs_once_per_document(spark, sf001):
    """Filtering on parsed fields must not copy the parse into the filter."""
    docs = spark.read.parquet(f"{sf001}/outbound_xml.parquet")
    parsed = documents.with_path_map(docs, "xml_content").where(F.col("error").isNull()).select(
        F.col("fields")["title"].alias("title"), F.col("fields")["isbn"].alias("isbn")
    )
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_jvm_flatten_agrees_on_regular_documents(spark, table_dir):
    from xmlzones.operators import encode, schemas

    catalog = spark.read.parquet(f"{table_dir}/book_catalog.parquet")
    docs = catalog.select("book_id", encode.encode_rows(catalog, "book").alias("xml")).where("xml IS NOT NULL")
    fields = [
        schemas.DeclaredField(1, "title", "string"),
        schemas.DeclaredField(2, "author/fname", "string"),
        schemas.DeclaredField(3, "author/lname", "string"),
        schemas.DeclaredField(4, "isbn", "string"),
    ]
    exact = documents.project_declared(documents.with_path_map(docs, "xml"), fields, keep=["book_id"])
    fast = documents.flatten_declared_in_jvm(docs, "xml", fields, keep=["book_id"])
    cols = ["book_id", "title", "author_fname", "author_lname", "isbn"]
    assert bf.spark_rows(fast, cols) == bf.spark_rows(exact, cols)
    assert operators_in(fast, "ArrowEvalPython") == 0


def operators_in(df, name: str) -> int:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return sum(1 for line in plan.splitlines() if line.startswith("(") and line.split(") ", 1)[-1].startswith(name))


def test_case_clashing_paths_cannot_be_stored():
    import pytest

    documents.check_storable(["id", "title", "processing_time"])
    with pytest.raises(ValueError, match="case"):
        documents.check_storable(["Title", "id", "title"])


def test_paths_cannot_take_the_zones_own_names(spark, tmp_path):
    import pytest

    # A made-up document with an element named like a partition column.
    docs = spark.createDataFrame([("<b><year>1999</year></b>",)], "text string")
    with pytest.raises(ValueError, match="year"):
        documents.flatten_inferred(spark, docs, "text", [], str(tmp_path), storable=True, reserved=["year"])


def test_jvm_flatten_sets_unreadable_documents_aside(spark):
    from xmlzones.operators import schemas

    # Made-up documents: one regular, one truncated.
    docs = spark.createDataFrame([(1, "<book><title> A </title></book>"), (2, "<book><title>B</ti")], "id int, xml string")
    fields = [schemas.DeclaredField(1, "title", "string")]
    got = {r.id: r for r in documents.flatten_declared_in_jvm(docs, "xml", fields, ["id"], corrupt_column="_corrupt").collect()}
    assert got[1].title == " A " and got[1]._corrupt is None
    assert got[2].title is None and got[2]._corrupt == "<book><title>B</ti"


def test_declared_types_read_leniently(spark):
    from xmlzones.operators import schemas

    # Made-up documents with a count that is not a number in the second one.
    docs = spark.createDataFrame([(1, "<r><n>007</n></r>"), (2, "<r><n>seven</n></r>")], "id int, xml string")
    fields = [schemas.DeclaredField(1, "n", "int")]
    got = {r.id: r.n for r in documents.project_declared(documents.with_path_map(docs, "xml"), fields, ["id"]).collect()}
    assert got == {1: 7, 2: None}
