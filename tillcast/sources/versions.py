"""Immutable, versioned folders.

All job output is written through this module: checkpoints, models, forecasts and table changes. A
version is committed only once its marker file is written, so readers never see a partial write,
and a restart skips any incomplete version and uses the next number. Nothing is renamed,
overwritten or deleted, which also makes this safe on object stores.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillcast.sources import files

STARTED_MARKER = "_STARTED"
COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True, order=True)
class Version:
    number: int
    path: str
    tag: str = ""


class VersionedFolders:
    """Manages the version folders ``ROOT/NAME-000001``, ``ROOT/NAME-000002`` and so on."""

    def __init__(self, spark: SparkSession, root: str, name: str = "version"):
        self.spark = spark
        self.prefix = f"{root}/{name}-"

    def complete(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = files.glob_paths(
            self.spark, f"{self.prefix}[0-9]*/{COMPLETE_MARKER}*"
        )
        matches = (
            re.fullmatch(rf"(.*-(\d+))/{COMPLETE_MARKER}\.?(.*)", marker)
            for marker in markers
        )
        return sorted(
            Version(int(match[2]), match[1], match[3]) for match in matches if match
        )

    def latest(self) -> Version | None:
        return max(self.complete(), default=None)

    def has(self, tag: str) -> bool:
        return any(version.tag == tag for version in self.complete())

    @contextmanager
    def create(self, tag: str = "") -> Iterator[Version]:
        """Reserve the next version folder and commit it if the ``with`` block succeeds."""
        if not re.fullmatch(r"[\w.-]*", tag):
            raise ValueError(f"{tag!r} may hold only letters, digits, '_', '.' and '-'")
        existing_folders = files.glob_paths(self.spark, f"{self.prefix}[0-9]*")
        matches = (re.search(r"-(\d+)$", folder) for folder in existing_folders)
        number = max((int(match[1]) for match in matches if match), default=0) + 1
        while not files.create_marker(
            self.spark, f"{self.prefix}{number:06d}/{STARTED_MARKER}"
        ):
            number += 1
        version = Version(number, f"{self.prefix}{number:06d}", tag)
        yield version
        marker = f"{COMPLETE_MARKER}.{tag}" if tag else COMPLETE_MARKER
        files.create_marker(self.spark, f"{version.path}/{marker}")
