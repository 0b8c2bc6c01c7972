"""Several stored tables that change together, or not at all.

The rows of a table lie in Parquet folders that are never changed once written. One small
text file per version lists, for every table, the folders it consists of. A load writes new
folders first and then the list that names them; readers follow the newest list, so they see
all of a load or nothing of it. A load that stops before that leaves the tables as they were,
and its folders are never looked at again.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.sinks import file_system


@dataclass(frozen=True)
class Version:
    """``number`` counts from 0, the version without any table. ``parts`` maps a table to
    its folders by name; ``notes`` holds small facts about the loads so far."""

    number: int = 0
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict[str, list[str]] = field(default_factory=dict)


class StoredTables:
    """The tables under one folder. One load at a time may change them; a second one that
    finishes later fails and can be run again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def current(self) -> Version:
        fs, folder = file_system(self.spark, f"{self.root}/_versions")
        if not fs.exists(folder):
            return Version()
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith((".", "_"))]
        if not numbers:
            return Version()
        text = self.spark.read.text(f"{self.root}/_versions/{max(numbers):09d}.json", wholetext=True).first()[0]
        return Version(**json.loads(text))

    def write(self, df: DataFrame, table: str) -> str:
        """Store rows in a new folder of ``table``; they count once a version names it."""
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def read(self, version: Version, table: str, parts: list[str] | None = None) -> DataFrame | None:
        """The table's rows in that version, or those of some of its parts; None when it has none."""
        kept = version.parts.get(table, {})
        paths = sorted({p for name, p in kept.items() if parts is None or name in parts})
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, before: Version, parts: dict[str, dict[str, str]], notes: dict[str, list[str]]) -> Version:
        """Make ``parts`` and ``notes`` the version that follows ``before``."""
        after = Version(before.number + 1, parts, notes)
        fs, final = file_system(self.spark, f"{self.root}/_versions/{after.number:09d}.json")
        _, draft = file_system(self.spark, f"{self.root}/_versions/_draft-{uuid.uuid4().hex}")
        fs.mkdirs(final.getParent())
        out = fs.create(draft, False)
        out.write(json.dumps(after.__dict__).encode())
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another load changed the tables under {self.root}; run this one again")
        return after
