"""Maintain the top contracts list, the names file, and the table of known names."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tollbook.functions.addresses import canonical_address
from tollbook.operators.attribution import rank_contracts_by_fee
from tollbook.operators.names import (
    LOOKUP_LIMIT,
    limit_contracts,
    first_usable_names,
    look_up_names,
    merge_names,
)
from tollbook.sources.csv_files import MissingColumnError, read_csv, write_csv_file
from tollbook.sources.schemas import FEED_SCHEMAS
from tollbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_contract_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``row_id`` and ``contract`` from a ``top_contracts.csv``."""
    return read_csv(spark, path, FEED_SCHEMAS["top_contracts"])


def read_names(spark: SparkSession, path: str) -> DataFrame:
    """Read ``row_id``, ``contract`` and ``names`` from a ``names.csv``."""
    return read_csv(spark, path, FEED_SCHEMAS["contract_names"])


def import_contract_files(
    spark: SparkSession,
    contract_lists: Mapping[str, str],
    names_files: Mapping[str, str],
) -> tuple[DataFrame, dict[str, str]]:
    """Read contract lists and names files of any column layout, given as name-to-path mappings.

    Return all records, with their ``file_name`` and position in the file as ``row_id``, and a
    mapping of each rejected file to its missing column. ``names`` is null for contract lists.
    """
    records = spark.createDataFrame(
        [], f"file_name string, {FEED_SCHEMAS['contract_names']}"
    )
    records, rejected = records.limit(0), {}
    for files, feed in (
        (contract_lists, "top_contracts"),
        (names_files, "contract_names"),
    ):
        for name, path in files.items():
            try:
                df = read_csv(spark, path, FEED_SCHEMAS[feed], renumber=True)
            except MissingColumnError as exc:
                log.warning("refused: %s", exc)
                rejected[name] = exc.column
            else:
                df = df.withColumn("file_name", lit(name))
                records = records.unionByName(df, allowMissingColumns=True)
    return records, rejected


def write_contract_list(
    contract_fees: DataFrame, folder: str, limit: int = LOOKUP_LIMIT
) -> str:
    """Create or replace ``top_contracts.csv`` with the top contracts by fee; return its path."""
    ranked = rank_contracts_by_fee(contract_fees, limit).select("row_id", "contract")
    return write_csv_file(ranked, folder, "top_contracts.csv")


def build_names_file(contracts_csv: str, responses: DataFrame, folder: str) -> str:
    """Create or replace ``names.csv`` from landed block-explorer responses; return its path."""
    contracts = read_contract_list(responses.sparkSession, contracts_csv)
    return write_csv_file(look_up_names(contracts, responses), folder, "names.csv")


def diff_contract_lists(old_list: DataFrame, new_list: DataFrame) -> DataFrame:
    """Return which contracts ``entered``, ``stayed`` in or ``left`` the top ``LOOKUP_LIMIT``."""

    def get_ranks(contracts: DataFrame, output_col: str) -> DataFrame:
        top_contracts = limit_contracts(contracts)
        by_contract = top_contracts.groupBy(
            canonical_address("contract").alias("contract")
        )
        return by_contract.agg(F.min("row_id").alias(output_col))

    movement = (
        when(col("old_row_id").isNull(), "entered")
        .when(col("new_row_id").isNull(), "left")
        .otherwise("stayed")
    )
    joined = get_ranks(old_list, "old_row_id").join(
        get_ranks(new_list, "new_row_id"), "contract", "full"
    )
    return joined.withColumn("movement", movement)


def upsert_names(warehouse: Warehouse, names: DataFrame) -> DataFrame:
    """Upsert a names file into the table of known names, and return each contract's change.

    Only usable names are merged, so a failed lookup never overwrites an existing name.
    """
    table = warehouse.table("known_names", "contract string, names string")
    existing = table.read()
    table.replace(merge_names(existing, first_usable_names(names)))
    return merge_names(existing, table.read())
