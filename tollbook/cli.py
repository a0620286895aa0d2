"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from tollbook.blocks import BlockRange
from tollbook.catalog import QUERIES
from tollbook.plans import (
    fee_tables,
    ledger,
    name_files,
    refetches,
    rewards,
    stage_loads,
)
from tollbook.plans.exports import ROW_KEYS, LoadedFeeds, load_export
from tollbook.plans.late_calls import merge_calls
from tollbook.plans.payouts import publish_payout
from tollbook.plans.report import publish_report
from tollbook.plans.storage_state import apply_updates
from tollbook.pricing import DEFAULT_PRICES, GasPrices
from tollbook.quality.balances import find_table_imbalances
from tollbook.quality.tables import audit_tables
from tollbook.session import build_session
from tollbook.sources.feeds import FILES_PER_BATCH, Feeds, FeedStreams
from tollbook.sources.warehouse import BLOCKS_PER_PARTITION, Warehouse
from tollbook.streaming import activity, fees, monitors, stages

STREAMS = {
    "steps": stages.follow_steps,
    "diffs": stages.follow_diffs,
    "block-fees": fees.follow_block_fees,
    "contract-fees": fees.follow_contract_fees,
    "readiness": monitors.follow_readiness,
    "lag-alerts": monitors.follow_lag_alerts,
    "hourly-load": activity.follow_hourly_load,
    "sessions": activity.follow_sessions,
}

ARGUMENT_SPECS = {
    "start_block": {"type": int, "help": "first block of the range"},
    "end_block": {"type": int, "help": "last block of the range, included"},
    "version": {"help": "label in the names of the published files"},
    "--version": {
        "help": "label in the file name, needed to publish again after a restatement"
    },
    "stream": {"choices": list(STREAMS)},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "--feeds": {"required": True, "help": "folder that holds <feed>.parquet"},
    "--chain": {"default": "mainnet"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--blocks-per-partition": {"type": int, "default": BLOCKS_PER_PARTITION},
    "--batch-blocks": {"type": int, "help": "keep progress after every so many blocks"},
    "--gas-per-step": {"type": Decimal, "default": DEFAULT_PRICES.gas_per_step},
    "--gas-per-diff": {"type": Decimal, "default": DEFAULT_PRICES.gas_per_diff},
    "--names": {"required": True, "help": "path of names.csv"},
    "--contracts": {"required": True, "help": "path of top_contracts.csv"},
    "--feed": {"choices": list(ROW_KEYS), "default": "chain_transactions"},
    "--export": {"required": True, "help": "folder of JSON-lines files"},
    "--output": {"required": True, "help": "folder to write to"},
    "--month": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "any day of the month",
    },
    "--interval": {"help": "keep polling, for example every '1 minute'"},
    "--files-per-batch": {"type": int, "default": FILES_PER_BATCH},
}
RANGE_ARGS = ("start_block", "end_block")
FEED_ARGS = ("--feeds", "--chain")
TABLE_ARGS = ("--warehouse", "--blocks-per-partition")
PRICE_ARGS = ("--gas-per-step", "--gas-per-diff")


class Commands:
    """The jobs, bound to a session and to the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def report(self) -> None:
        """Run everything and publish the labelled ranking."""
        path = publish_report(
            self._feeds(),
            self._warehouse(),
            *self._range(),
            self.args.version,
            names_csv=self.args.names,
            output_folder=self.args.output,
            prices=self._prices(),
            batch_blocks=self.args.batch_blocks,
        )
        print(path)

    def payout(self) -> None:
        """Take in late rows and refetches; publish the ranking, the payouts and the ledger."""
        payout = publish_payout(
            self._feeds(),
            self._warehouse(),
            *self._range(),
            self.args.version,
            names_csv=self.args.names,
            output_folder=self.args.output,
            prices=self._prices(),
        )
        print(payout.report, payout.allocations, sep="\n")

    def load_steps(self) -> None:
        """Append calls with their own steps to the steps stage table."""
        batch = self.args.batch_blocks
        stage_loads.load_steps(self._feeds(), self._warehouse(), *self._range(), batch)

    def load_diffs(self) -> None:
        """Append storage entry counts to the diffs stage table."""
        batch = self.args.batch_blocks
        stage_loads.load_diffs(self._feeds(), self._warehouse(), *self._range(), batch)

    def build_tables(self) -> None:
        """Create or replace the derived fee tables."""
        prices = self._prices()
        fee_tables.build_fee_tables(
            self._feeds(), self._warehouse(), *self._range(), prices
        )

    def audit(self) -> None:
        """Check that the stored tables cover the range and balance; exit with an error if not."""
        warehouse = self._warehouse()
        coverage = audit_tables(warehouse, BlockRange(*self._range())).toPandas()
        imbalances = find_table_imbalances(
            warehouse, self._feeds_in_range().transactions()
        )
        unbalanced = dict(imbalances.groupBy("check_name").count().collect())
        print(coverage.to_string(index=False))
        print("out of balance:", unbalanced or "nothing")
        if failed := [
            *coverage.table_name[~coverage.ok] + " coverage",
            *sorted(unbalanced),
        ]:
            raise SystemExit(f"the audit failed: {', '.join(failed)}")

    def merge_late(self) -> None:
        """Merge calls that arrived after their blocks were loaded, and restate the fees."""
        merge_calls(self._warehouse(), self._feeds_in_range().traces())
        fee_tables.restate_fee_tables(self._feeds(), self._warehouse())

    def repair(self) -> None:
        """Take in refetched blocks, repair the diffs and restate the fees."""
        warehouse = self._warehouse()
        refetches.ingest_responses(
            warehouse, self._feeds_in_range().read("state_refetches")
        )
        refetches.repair_diffs(warehouse, *self._range())
        fee_tables.restate_fee_tables(self._feeds(), warehouse)

    def top_contracts(self) -> None:
        """Write the list of contracts whose names should be looked up."""
        contract_fees = self._warehouse().contract_fees.read()
        print(name_files.write_contract_list(contract_fees, self.args.output))

    def names(self) -> None:
        """Build names.csv from the block explorer's landed responses."""
        responses = Feeds(self.spark, self.args.feeds, self.args.chain).read(
            "name_responses"
        )
        print(
            name_files.build_names_file(
                self.args.contracts, responses, self.args.output
            )
        )

    def allocate(self) -> None:
        """Publish the payouts for the stored contract fees."""
        allocations = rewards.allocate_rewards(self._warehouse().contract_fees.read())
        print(
            rewards.publish_allocations(
                allocations, self.args.output, self.args.version
            )
        )

    def post_ledger(self) -> None:
        """Post the stored fee shares of some months, or all, to the ledger."""
        ledger.post_months(self._feeds().headers(), self._warehouse(), self.args.month)

    def apply_state(self) -> None:
        """Apply state updates to the table of current slot values."""
        apply_updates(self._warehouse(), self._feeds_in_range().state_updates())

    def load_export(self) -> None:
        """Land a JSON-lines export of a feed; batch jobs on this warehouse then read it instead."""
        load_export(
            self._warehouse(), self.args.feed, self.args.export, self.args.chain
        )

    def follow(self) -> None:
        """Run a streaming job."""
        args = self.args
        feeds = FeedStreams(
            self.spark,
            args.feeds,
            args.chain,
            files_per_batch=args.files_per_batch,
            interval=args.interval,
        )
        STREAMS[args.stream](feeds, self._warehouse()).awaitTermination()

    def query(self) -> None:
        """Compute a named result over all blocks, and save it as Parquet in a new folder."""
        QUERIES[self.args.query](self.spark, self.args.feeds).write.parquet(
            self.args.output
        )

    def _range(self) -> tuple[int, int]:
        return self.args.start_block, self.args.end_block

    def _feeds(self) -> Feeds:
        args = self.args
        return LoadedFeeds(
            self.spark, args.feeds, args.chain, warehouse=self._warehouse()
        )

    def _feeds_in_range(self) -> Feeds:
        return self._feeds().within(BlockRange(*self._range()))

    def _warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.warehouse, self.args.blocks_per_partition
        )

    def _prices(self) -> GasPrices:
        return GasPrices(self.args.gas_per_step, self.args.gas_per_diff)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(prog="tollbook")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Commands], None], *arguments: str) -> None:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENT_SPECS[argument])

    load = (*RANGE_ARGS, *FEED_ARGS, *TABLE_ARGS)
    add(
        Commands.report,
        *load,
        "version",
        "--names",
        "--output",
        "--batch-blocks",
        *PRICE_ARGS,
    )
    add(Commands.payout, *load, "version", "--names", "--output", *PRICE_ARGS)
    add(Commands.load_steps, *load, "--batch-blocks")
    add(Commands.load_diffs, *load, "--batch-blocks")
    add(Commands.build_tables, *load, *PRICE_ARGS)
    add(Commands.audit, *load)
    add(Commands.merge_late, *load)
    add(Commands.repair, *load)
    add(Commands.top_contracts, *TABLE_ARGS, "--output")
    add(Commands.names, *FEED_ARGS, "--contracts", "--output")
    add(Commands.allocate, *TABLE_ARGS, "--output", "--version")
    add(Commands.post_ledger, *FEED_ARGS, *TABLE_ARGS, "--month")
    add(Commands.apply_state, *load)
    add(Commands.load_export, *TABLE_ARGS, "--feed", "--export", "--chain")
    add(
        Commands.follow,
        "stream",
        *FEED_ARGS,
        *TABLE_ARGS,
        "--interval",
        "--files-per-batch",
    )
    add(Commands.query, "query", "--feeds", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, on the active session if there is one."""
    args = build_parser().parse_args(argv)
    args.command(Commands(SparkSession.getActiveSession() or build_session(), args))
