"""Numbered, committed versions of a saved artifact under one folder.

Each save goes to ``<path>/v=NNNNNN`` and is committed by a marker file written
last; loads take the newest committed version. Earlier versions are kept, so a
save never removes what an earlier run wrote.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from welldeck.sources import files

MARKER = "_COMMITTED"


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n[2:]) for n in files.list_names(spark, path) if n.startswith("v="))


def new_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version (not yet committed)."""
    versions = _versions(spark, path)
    return f"{path.rstrip('/')}/v={(versions[-1] + 1 if versions else 1):06d}"


def commit(spark: SparkSession, version_dir: str) -> None:
    files.write_text(spark, f"{version_dir}/{MARKER}", "")


def latest(spark: SparkSession, path: str) -> str:
    """Folder of the newest committed version."""
    for v in reversed(_versions(spark, path)):
        folder = f"{path.rstrip('/')}/v={v:06d}"
        if files.exists(spark, f"{folder}/{MARKER}"):
            return folder
    raise FileNotFoundError(f"no committed version under {path}")


def exists(spark: SparkSession, path: str) -> bool:
    try:
        latest(spark, path)
        return True
    except FileNotFoundError:
        return False
