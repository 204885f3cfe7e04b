"""Named results that are replaced in a single step, such as saved models and keyed tables.

A replacement is first written in full as a new version beside the ones before
it. It counts from the moment a small marker file names it, and creating one
file is a single step on every file system. Readers take the version that was
marked last. A job that stops half way, or decides against its version, so
leaves everything as it was, and a reader never meets half a result.

Earlier versions stay where they are; remove them by hand once nothing reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from bidscore.storage import file_system


def new_version(folder: str) -> str:
    """A path for the next version of what ``folder`` holds. Nothing is created yet."""
    return f"{folder.rstrip('/')}/versions/{uuid.uuid4().hex[:12]}"


def _markers(spark: SparkSession, folder: str) -> list[str]:
    fs, target = file_system(spark, f"{folder.rstrip('/')}/published")
    return sorted(status.getPath().getName() for status in fs.listStatus(target)) if fs.exists(target) else []


def publish(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version``, a finished path from ``new_version``, the one that readers get."""
    markers = _markers(spark, folder)
    number = int(markers[-1].partition("-")[0]) + 1 if markers else 0
    fs, marker = file_system(spark, f"{folder.rstrip('/')}/published/{number:08d}-{version.rpartition('/')[2]}")
    fs.create(marker, False).close()


def published(spark: SparkSession, folder: str) -> str | None:
    """The path of the version published last, or None where there is none."""
    markers = _markers(spark, folder)
    return f"{folder.rstrip('/')}/versions/{markers[-1].partition('-')[2]}" if markers else None
