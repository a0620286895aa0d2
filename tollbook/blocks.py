"""Inclusive ranges of block numbers, used to specify which blocks a job processes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col


@dataclass(frozen=True)
class BlockRange:
    """An inclusive range of blocks from ``first`` to ``last``; empty if ``last < first``."""

    first: int
    last: int

    @property
    def size(self) -> int:
        """The number of blocks in the range."""
        return max(self.last - self.first + 1, 0)

    def covers(self, column: str = "block_number") -> Column:
        """Return a range predicate that can be pushed down to Parquet scans."""
        return col(column).between(self.first, self.last)

    def batches(self, size: int | None) -> Iterator[BlockRange]:
        """Yield consecutive batches of up to ``size`` blocks, or the whole range if ``None``."""
        if size is not None and size < 1:
            raise ValueError(f"a batch needs at least one block, not {size}")
        stride = size or max(self.size, 1)
        for first in range(self.first, self.last + 1, stride):
            yield BlockRange(first, min(first + stride - 1, self.last))

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"


NO_BLOCKS = BlockRange(0, -1)
# Unbounded range. Blocks before the first or after the last existing block do not count as missing.
ALL_BLOCKS = BlockRange(-(2**63) + 2, 2**63 - 3)
