"""Per-document rules: path maps, normal form and well-formedness."""

from __future__ import annotations

import pytest

from xmlzones.functions import xmltree


def fields(text):
    value, error = xmltree.fields_or_error(text)
    assert error is None, error
    return value


# The documents below are made up for these tests.
@pytest.mark.parametrize(
    "doc, expected",
    [
        ("<r><t>  A </t></r>", {"t": "  A ", "": None}),
        ("<r><t/></r>", {"t": None, "": None}),
        ("<r><a><b><c>1</c></b></a></r>", {"a_b_c": "1", "a_b": None, "a": None, "": None}),
        ("<r><t>1</t><t>2</t></r>", {"t": "2", "": None}),
        ("<r><t>1</t><t/></r>", {"t": None, "": None}),
        ("<r><a><f>1</f></a><a><l>2</l></a></r>", {"a_f": "1", "a_l": "2", "a": None, "": None}),
        ("<r><a_b>1</a_b><a><b>2</b></a></r>", {"a_b": "2", "a": None, "": None}),
        ('<r id="1"><t k="v">A</t></r>', {"t": "A", "": None}),
        ("<r>h<t>A<b>x</b>z</t></r>", {"t_b": "x", "t": "A", "": "h"}),
        ('<r xmlns:n="urn:n"><n:t>A</n:t></r>', {"{urn:n}t": "A", "": None}),
        ("<r><t><![CDATA[a<b]]> &amp; c</t></r>", {"t": "a<b & c", "": None}),
        ("<r><t>007</t></r>", {"t": "007", "": None}),
        ("<r><t>a<!--c-->b</t></r>", {"t": "ab", "": None}),
        ('<!DOCTYPE r [<!ENTITY e "ee">]><r><t>&e;</t></r>', {"t": "ee", "": None}),
    ],
)
def test_path_map_rules(doc, expected):
    assert fields(doc) == expected


def test_post_order_puts_children_before_parent():
    book = "<book><title>T</title><author><fname>F</fname><lname>L</lname></author></book>"
    assert list(fields(book)) == ["title", "author_fname", "author_lname", "author", ""]


def test_deep_document_does_not_recurse():
    depth = 5000
    doc = "<r>" + "<a>" * depth + "x" + "</a>" * depth + "</r>"
    result = fields(doc)
    assert result["_".join(["a"] * depth)] == "x"


@pytest.mark.parametrize(
    "doc, expected",
    [
        ('<?xml version="1.0"?><r><!--c--><t></t></r>', "<r><t /></r>"),
        ("<r k='v'><![CDATA[a<b]]></r>", '<r k="v">a&lt;b</r>'),
        ('<n:r xmlns:n="urn:n"/>', '<ns0:r xmlns:ns0="urn:n" />'),
        ('<r xmlns="urn:d"><t>x</t></r>', '<ns0:r xmlns:ns0="urn:d"><ns0:t>x</ns0:t></ns0:r>'),
        ("<r>a &#233; <t>b</t> tail</r>", "<r>a é <t>b</t> tail</r>"),
    ],
)
def test_normal_form(doc, expected):
    xml, error = xmltree.normal_form_or_error(doc)
    assert error is None
    assert xml == expected
    again, _ = xmltree.normal_form_or_error(xml)
    assert again == xml


# Deliberately broken documents, made up for this test.
@pytest.mark.parametrize(
    "doc",
    [
        "<r><t>A</t>",
        "<r><t>A</x></r>",
        "<r>a & b</r>",
        "hello",
        "",
        None,
        "<r><t>A</t></r>junk",
        "<r/><r/>",
        "<r><x:t>1</x:t></r>",
    ],
)
def test_not_well_formed(doc):
    value, error = xmltree.fields_or_error(doc)
    assert value is None and error
    xml, error2 = xmltree.normal_form_or_error(doc)
    assert xml is None and error2


def test_trailing_comment_and_whitespace_are_allowed():
    assert fields("<r><t>1</t></r>\n  <!-- end --><?pi x?>\n") == {"t": "1", "": None}


def test_entity_expansion_bomb_is_rejected():
    # A made-up document whose nested entities would expand to gigabytes.
    levels = "".join(f'<!ENTITY e{i} "{f"&e{i - 1};" * 10}">' for i in range(1, 10))
    doc = f'<!DOCTYPE r [<!ENTITY e0 "ha">{levels}]><r>&e9;</r>'
    value, error = xmltree.fields_or_error(doc)
    assert value is None and error


def test_external_entities_are_not_fetched():
    # A made-up document pointing an entity at a local file.
    doc = '<!DOCTYPE r [<!ENTITY x SYSTEM "file:///etc/hostname">]><r>&x;</r>'
    value, error = xmltree.fields_or_error(doc)
    assert value is None or value.get("") in (None, "")


def test_normal_form_as_written_by_hand():
    dublin, schema = "http://purl.org/dc/elements/1.1/", "http://www.w3.org/2001/XMLSchema-instance"
    for text, want in [
        (f'<dc:a xmlns:dc="{dublin}" xmlns:xsi="{schema}" xsi:nil="true"/>', f'<ns0:a xmlns:ns0="{dublin}" xmlns:ns1="{schema}" ns1:nil="true" />'),
        ("<a>x&#13;y<b c='1&#10;\"' xml:lang='en'></b> &gt; </a>", '<a>x&#13;y<b c="1&#10;&quot;" xml:lang="en" /> &gt; </a>'),
        ("<a>" * 5000 + "x" + "</a>" * 5000, "<a>" * 5000 + "x" + "</a>" * 5000),
    ]:
        assert xmltree.normal_form_or_error(text) == (want, None)
        assert xmltree.normal_form_or_error(want) == (want, None)
