"""Topic transports: the file transport's columns and offsets, and the Kafka
options (no broker or connector is available, so only the wiring is checked)."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from xmlzones.sources import topics


def test_file_transport_round_trip(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/outbound_xml.parquet")
    msgs = topics.to_messages(docs, "t", value="xml_content", timestamp="created_at")
    topics.write_messages(msgs, f"{scratch}/topic")
    topics.write_messages(msgs, f"{scratch}/topic")
    back = topics.read_topic(spark, f"{scratch}/topic", "t")
    assert back.columns == topics.MESSAGE_COLUMNS
    assert back.count() == 2 * docs.count()
    assert back.where(F.col("key").isNotNull()).count() == 0
    assert back.where("timestampType != 0").count() == 0
    ids = back.select("partition", "offset").distinct().count()
    assert ids == back.count()


def test_starting_offsets_per_partition(spark, sf001):
    path = f"{sf001}/topic_messages.parquet"
    got = topics.read_topic(spark, path, "catalog-books", starting_offsets={0: 30, 1: 0})
    assert got.where("partition NOT IN (0, 1)").count() == 0
    assert got.where("partition = 0 AND offset < 30").count() == 0
    with pytest.raises(ValueError):
        topics.read_topic(spark, path, "catalog-books", starting_offsets="latest")


def test_kafka_reader_is_wired_to_the_kafka_source(spark):
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        topics.read_topic(spark, "broker:9092", "catalog-books", transport="kafka", starting_offsets={0: 5})
    with pytest.raises(ValueError):
        topics.read_topic(spark, "broker:9092", "catalog-books", transport="kafka", starting_offsets=5)


def test_kafka_writer_sends_only_the_sink_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/outbound_xml.parquet")
    msgs = topics.to_messages(docs, "t", value="xml_content", timestamp="created_at")
    assert topics._kafka_columns(msgs).columns == ["key", "value", "topic"]
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        topics.write_messages(msgs, "broker:9092", transport="kafka")
