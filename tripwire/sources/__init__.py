"""Readers and decoders for the raw inputs: topics, click files, the activity
table and rule documents. Each decoder returns accepted rows and a quarantine
of rejected records with a reason, both lazy."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Decoded(NamedTuple):
    """Result of decoding raw records: typed rows and rejected records."""

    rows: DataFrame
    rejects: DataFrame
