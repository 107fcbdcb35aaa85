"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import SparkSession

from welldeck.session import default_store
from welldeck.streaming.telemetry import source_tag


def store_root(spark: SparkSession, store: str | None, source_dir: str | None = None) -> str:
    """The given output root, or a folder in the session's shared folder: one for each feed, so feeds never mix."""
    if store:
        return store.rstrip("/")
    root = default_store(spark).rstrip("/")
    return f"{root}/feeds/{source_tag(source_dir, '')}" if source_dir else root
