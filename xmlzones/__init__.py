"""xmlzones: XML message feeds to clean, partitioned Parquet zones on Spark.

Publish table rows as XML messages, read topics as streams, flatten documents with
or without a declared schema, de-duplicate under a watermark, land records in an
hourly raw zone and promote validated, trimmed days into a processed zone.
"""

__version__ = "0.1.0"
