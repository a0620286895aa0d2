"""Incremental aggregates whose update cost scales with the batch size, not the full history."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tollbook.sources.tables import Table

CHANGES_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class Rollup:
    """Running totals stored as a ``snapshot`` plus the rows appended to ``changes`` after it.

    ``as_totals`` maps change rows to the snapshot schema. ``combine`` aggregates those rows and
    must return the same result regardless of how they were pre-aggregated.
    """

    changes: Table
    snapshot: Table
    as_totals: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return current totals, ignoring the snapshot if ``changes`` was rewritten after it."""
        try:
            new_changes_df = self.changes.added_since(self._reflected())
        except ValueError:
            return self.combine(self.as_totals(self.changes.read()))
        return self.combine(
            self.snapshot.read().unionByName(self.as_totals(new_changes_df))
        )

    def compact(self) -> None:
        """Write a new snapshot once enough changes have accumulated. Safe to skip."""
        latest_version = self.changes.version().number
        if latest_version - self._reflected() >= CHANGES_PER_SNAPSHOT:
            self.snapshot.replace(
                self.read(), notes={self.changes.name: latest_version}
            )

    def _reflected(self) -> int:
        return self.snapshot.version().notes.get(self.changes.name, 0)
