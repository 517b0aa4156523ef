"""Structured Streaming ingest of message topics into the raw zone."""
