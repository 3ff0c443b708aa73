"""A commit log that resolves a table's current state without listing its directory."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.sources import files


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of small JSON files in a table's directory, numbered consecutively from 1.

    The latest entry holds the current state. It is found by exponential search, so a million
    entries take about forty lookups. Appending an entry commits a change; none is ever overwritten.
    """

    table: str

    def latest(self, spark: SparkSession) -> dict:
        """Return the latest entry with its `number`, or `{"number": 0}` if the log is empty."""

        def is_missing(version: int) -> bool:
            return not files.exists(spark, self._note(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return (
            json.loads(files.read_text_file(spark, self._note(version)))
            if version
            else {"number": 0}
        )

    def add(self, spark: SparkSession, latest: dict, **changes: object) -> None:
        """Commit `latest` plus `changes` as the next entry; raise on a conflicting commit."""
        version = latest["number"] + 1
        content = json.dumps({**latest, **changes, "number": version})
        files.write_text_if_absent(spark, self._note(version), content)
        if files.read_text_file(spark, self._note(version)) != content:
            raise OSError(
                f"{self.table} was changed meanwhile; is a second writer running?"
            )

    def _note(self, version: int) -> str:
        return f"{self.table}/_journal/{version // 1000:07d}/{version:010d}.json"
