"""tripwire: rule-based detection over event tables and streams, built on Spark.

Raw inputs (message-queue records, click CSV lines, an operational activity
table, uploaded rule documents) are decoded into typed events, windowed,
tracked in keyed state, combined by joins or SQL, and turned into alerts.
Every transformation is an ordinary lazy DataFrame function, so the same
code runs over history in batch and, where Spark allows, over live streams.
"""

__version__ = "0.1.0"
