"""The warehouse catalogue: table names, schemas and file layouts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tollbook.sources.schemas import STORAGE_DIFFS_TYPE
from tollbook.sources.scratch import new_scratch_folder
from tollbook.sources.tables import BlockTable, TableLayout, Table

BLOCKS_PER_PARTITION = 1000

FAILED_RANGES_SCHEMA = (
    "first_block bigint, last_block bigint, reason string, detail string"
)
CONTRACT_FEES_SCHEMA = (
    "contract string, l1_fee_per_contract double, l2_fee_per_contract double"
)


class Warehouse:
    """A collection of tables under one root directory.

    Tables shared by several jobs are attributes. Job-specific tables are opened with ``table``
    or ``block_table``. ``blocks_per_partition`` sets the granularity of partition pruning and
    cannot change once a table has been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        blocks_per_partition: int = BLOCKS_PER_PARTITION,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.blocks_per_partition = blocks_per_partition

        # Staging tables and the block ranges that failed to load.
        self.steps = self.block_table(
            "stage_steps",
            """trace_id string, tx_hash string, trace_type string, caller string,
            contract string, function string, steps bigint, individual_steps bigint""",
        )
        self.diffs = self.block_table(
            "stage_diffs", "contract string, updates_per_block bigint, origin string"
        )
        self.steps_failures = self.table("stage_steps_failures", FAILED_RANGES_SCHEMA)
        self.diffs_failures = self.table("stage_diffs_failures", FAILED_RANGES_SCHEMA)
        self.refetched_updates = self.block_table(
            "refetched_updates",
            f"response_id bigint, fetched_at timestamp, storage_diffs {STORAGE_DIFFS_TYPE}",
        )

        # The eight tables derived by fee attribution.
        self.block_fees = self.block_table(
            "block_fees", "block_fee decimal(38,0)", in_order=()
        )
        self.builtin_gas = self.block_table("builtin_gas", "builtin_gas decimal(38,2)")
        self.contract_steps = self.block_table(
            "contract_steps",
            "contract string, steps_per_contract bigint, steps_per_block bigint",
            in_order=("contract",),
        )
        self.contract_diffs = self.block_table(
            "contract_diffs",
            "contract string, diffs_per_contract bigint, diffs_per_block bigint",
            in_order=("contract",),
        )
        self.merged_usage = self.block_table(
            "merged_usage",
            "contract string, steps_per_contract bigint, diffs_per_contract bigint",
        )
        self.block_usage = self.block_table(
            "block_usage",
            """contract string, steps_per_contract bigint, steps_per_block bigint,
            diffs_per_contract bigint, diffs_per_block bigint, contracts_per_block bigint,
            block_fee decimal(38,0)""",
        )
        self.fee_shares = self.block_table(
            "fee_shares",
            """contract string,
            fee_proportion_per_block_steps double, fee_proportion_per_block_diffs double,
            fee_proportion_per_contract_diffs double, fee_proportion_per_contract_steps double,
            l1_fee double, l2_fee double""",
        )
        self.contract_fees = self.table("contract_fees", CONTRACT_FEES_SCHEMA)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for a one-off run."""
        return cls(spark, new_scratch_folder(spark))

    def table(self, name: str, schema: str, partition_by: str | None = None) -> Table:
        """Open a table, partitioned by an SQL expression that gives a whole number, or not."""
        return Table(self.spark, self.root, name, TableLayout(schema, partition_by))

    def block_table(
        self, name: str, columns: str, in_order: tuple[str, ...] | None = None
    ) -> BlockTable:
        """Open a table of ``block_number`` and ``columns``, partitioned by block range.

        With ``in_order`` its files follow each other in block order; the columns named there
        break ties, so that one large block can span files.
        """
        layout = TableLayout(
            f"block_number bigint, {columns}",
            order_by=in_order or (),
            total_order=in_order is not None,
        )
        return BlockTable(
            self.spark, self.root, name, layout, self.blocks_per_partition
        )
