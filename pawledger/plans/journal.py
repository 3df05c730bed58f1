"""A journal of run attempts and finished steps, stored alongside the run's output."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from pawledger.storage.files import Folder


@dataclass(frozen=True)
class JournalEntry:
    """A step event ('started', 'finished' or 'failed') or a run event ('completed').

    `source` identifies the input that a finished step processed.
    """

    attempt: int
    event: str
    step: str | None = None
    rows: int | None = None
    source: str | None = None
    error: str | None = None


class Journal:
    """An append-only log with one numbered JSON file per entry, so an interruption cannot corrupt existing entries."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.entries = [
            JournalEntry(**json.loads(self._folder.read_text(name)))
            for name in self._folder.find("*.json")
        ]

    def record(self, entry: JournalEntry) -> None:
        """Append and persist an entry."""
        self._folder.add_text(
            f"{len(self.entries):06d}.json",
            json.dumps(asdict(entry), ensure_ascii=False),
        )
        self.entries.append(entry)

    def next_attempt(self) -> int:
        """Return the next attempt number."""
        return max((entry.attempt for entry in self.entries), default=0) + 1

    def finished(self, steps: list[str], source: str | None) -> dict[str, JournalEntry]:
        """Return the valid 'finished' entries for `source`. Starting a step invalidates it and all later steps."""
        valid_entries: dict[str, JournalEntry] = {}
        for entry in self.entries:
            if entry.event == "started":
                valid_entries = {
                    name: valid_entries[name]
                    for name in steps[: steps.index(entry.step)]
                    if name in valid_entries
                }
            elif entry.event == "finished" and entry.source == source:
                valid_entries[entry.step] = entry
        return valid_entries
