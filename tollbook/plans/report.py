"""End-to-end pipeline from the raw feeds to a labelled CSV ranking of contracts by fees."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators.attribution import rank_contracts_by_fee
from tollbook.operators.names import label_contracts
from tollbook.plans.fee_tables import update_fee_tables
from tollbook.plans.name_files import read_names
from tollbook.plans.stage_loads import load_stages
from tollbook.pricing import DEFAULT_PRICES, GasPrices
from tollbook.sources.csv_files import read_csv, versioned_name, write_csv_file
from tollbook.sources.feeds import Feeds
from tollbook.sources.warehouse import Warehouse

REPORT_SIZE = 10_000
REPORT_SCHEMA = """row_id bigint, contract string, l1_fee_per_contract_eth double,
    l2_fee_per_contract_eth double, fee_per_contract double, names string"""


def publish_report(
    feeds: Feeds,
    warehouse: Warehouse,
    start_block: int,
    end_block: int,
    version: str,
    *,
    names_csv: str,
    output_folder: str,
    prices: GasPrices = DEFAULT_PRICES,
    size: int = REPORT_SIZE,
    batch_blocks: int | None = None,
) -> str:
    """Load, attribute, rank and label an inclusive block range; return the report's path.

    The report is written to ``fee_amounts_v<version>.csv``. Rerun the job after an interruption
    or when late data arrives: it runs incrementally and gives the same result as a full run.
    Blocks missing from the feeds are recorded in the failures tables and skipped, but a failed
    load aborts the job before it can publish a partial ranking.
    """
    file_name = versioned_name("fee_amounts", version)
    names = read_names(feeds.spark, names_csv)
    load_stages(feeds, warehouse, start_block, end_block, batch_blocks)
    update_fee_tables(feeds, warehouse, start_block, end_block, prices)
    report = label_contracts(
        rank_contracts_by_fee(warehouse.contract_fees.read(), size), names
    )
    return write_csv_file(report, output_folder, file_name)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a published report."""
    return read_csv(spark, path, REPORT_SCHEMA)
