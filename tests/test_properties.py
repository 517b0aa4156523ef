"""Properties on generated input: round trips and idempotence."""

from __future__ import annotations

import math

import brute_force as bf
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from xmlzones.functions import xmltree
from xmlzones.functions.columns import plain_decimal
from xmlzones.operators import documents, encode, records

# Text XML can carry unchanged: no forbidden characters, no carriage return
# (parsers turn it into a line feed), no surrogates.
xml_text = st.text(
    alphabet=st.characters(
        blacklist_categories=("Cs",),
        blacklist_characters="\r￾￿" + "".join(chr(c) for c in range(0x20) if chr(c) not in "\t\n"),
    ),
    min_size=1,
    max_size=40,
)
rows = st.lists(
    st.tuples(st.one_of(st.none(), xml_text), st.one_of(st.none(), xml_text), st.one_of(st.none(), xml_text)),
    min_size=1,
    max_size=30,
)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])


@SLOW
@given(rows)
def test_encode_then_flatten_returns_values(spark, values):
    df = spark.createDataFrame(values, "title string, isbn string, note string")
    out = df.select("*", encode.encode_rows(df, "book").alias("xml"))
    flat = documents.with_path_map(out, "xml").collect()
    for r in flat:
        assert r.error is None
        for c in ("title", "isbn", "note"):
            assert r.fields.get(c) == r[c]


@SLOW
@given(rows)
def test_normal_form_is_idempotent(spark, values):
    df = spark.createDataFrame(values, "title string, isbn string, note string")
    docs = df.select(encode.encode_rows(df, "book").alias("xml"))
    once = documents.with_normal_form(docs, "xml").select(F.col("xml").alias("once"))
    twice = documents.with_normal_form(once, "once").select("once", F.col("xml").alias("twice")).collect()
    assert all(r.once == r.twice for r in twice)


@SLOW
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\na ", max_size=8)), min_size=1, max_size=30))
def test_trim_is_idempotent_and_strips_spaces_only(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = records.trim_strings(df)
    twice = records.trim_strings(once)
    got = [r.s for r in once.collect()]
    assert got == [r.s for r in twice.collect()]
    assert got == [None if v is None else v.strip(" ") for v in values]


@SLOW
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_plain_decimal_reads_back_exactly(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(plain_decimal("x").alias("s")).collect()]
    for v, s in zip(values, got):
        assert "E" not in s and "e" not in s and "." in s
        assert float(s) == v or (v == 0 and float(s) == 0 and math.copysign(1, v) == math.copysign(1, float(s)))
        assert s == bf.plain(v)


@settings(max_examples=200, deadline=None)
@given(st.recursive(st.text(alphabet="ab <&>", max_size=5), lambda kids: st.lists(kids, max_size=3), max_leaves=12))
def test_path_map_of_generated_trees_matches_recursive_rule(tree):
    def render(node, tag):
        if isinstance(node, str):
            return f"<{tag}>{node.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')}</{tag}>"
        return f"<{tag}>" + "".join(render(child, f"t{i}") for i, child in enumerate(node)) + f"</{tag}>"

    doc = render(tree, "r")
    value, error = xmltree.fields_or_error(doc)
    assert error is None
    assert value == bf.path_map(doc)


@SLOW
@given(rows)
def test_jvm_and_exact_flatten_agree_on_regular_documents(spark, values):
    from xmlzones.operators.schemas import DeclaredField

    df = spark.createDataFrame(values, "title string, isbn string, note string")
    docs = df.select(F.monotonically_increasing_id().alias("id"), encode.encode_rows(df, "book").alias("xml"))
    fields = [DeclaredField(1, "title", "string"), DeclaredField(2, "isbn", "string"), DeclaredField(3, "note", "string")]
    exact = documents.project_declared(documents.with_path_map(docs, "xml"), fields, ["id"])
    fast = documents.flatten_declared_in_jvm(docs, "xml", fields, ["id"])
    cols = ["id", "title", "isbn", "note"]
    assert bf.spark_rows(fast, cols) == bf.spark_rows(exact, cols)
