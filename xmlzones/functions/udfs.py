"""Arrow-batched UDFs around the per-document XML helpers.

Spark has no built-in that parses XML without a schema and keeps the exact
well-formedness rules, so parsing runs here, one Arrow batch at a time.  Each UDF
parses a document once and returns a struct; callers take its fields in the JVM.

The UDFs are marked non-deterministic on purpose: that stops the optimizer from
copying the call into a pushed-down filter or into each field access of the
struct, so every document is parsed exactly once per plan.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xmlzones.functions import xmltree

# Ship these helpers to Python workers by value, so executors need no install of
# this package to run them.
cloudpickle.register_pickle_by_value(xmltree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_MAP_TYPE = T.MapType(T.StringType(), T.StringType(), valueContainsNull=True)

PARSED_TYPE = T.StructType(
    [
        T.StructField("root", T.StringType(), True),
        T.StructField("fields", PATH_MAP_TYPE, True),
        T.StructField("error", T.StringType(), True),
    ]
)

NORMALIZED_TYPE = T.StructType(
    [
        T.StructField("xml", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def _parse_texts(texts: pd.Series) -> pd.DataFrame:
    roots, fields, errors = [], [], []
    for text in texts:
        root, value, error = xmltree.root_fields_error(None if text is None else str(text))
        roots.append(root)
        fields.append(value)
        errors.append(error)
    return pd.DataFrame({"root": roots, "fields": fields, "error": errors})


def _normalize_texts(texts: pd.Series) -> pd.DataFrame:
    xmls, errors = [], []
    for text in texts:
        value, error = xmltree.normal_form_or_error(None if text is None else str(text))
        xmls.append(value)
        errors.append(error)
    return pd.DataFrame({"xml": xmls, "error": errors})


_parse_udf = F.pandas_udf(_parse_texts, PARSED_TYPE).asNondeterministic()
_normalize_udf = F.pandas_udf(_normalize_texts, NORMALIZED_TYPE).asNondeterministic()


def parse_xml(text: Column | str) -> Column:
    """``struct<root string, fields map<string,string>, error string>`` for an XML text column.

    ``root`` is the root element's tag and ``fields`` the path map of a well-formed
    document, and both are null otherwise;
    ``error`` says why a document is not well-formed and is null when it is.
    """
    return _parse_udf(F.col(text) if isinstance(text, str) else text)


def normalize_xml(text: Column | str) -> Column:
    """``struct<xml string, error string>``: the normal form, or why there is none."""
    return _normalize_udf(F.col(text) if isinstance(text, str) else text)
