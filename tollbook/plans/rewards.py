"""Compute reward payouts from attributed fees and publish them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tollbook.functions.amounts import wei_to_eth
from tollbook.operators.attribution import total_fee
from tollbook.operators.ordering import with_position
from tollbook.sources.csv_files import read_csv, versioned_name, write_csv_folder
from tollbook.sources.files import FileSystemClient

REWARD_RATE = 0.1
MIN_PAYOUT_ETH = 0.000135
ALLOCATIONS_SCHEMA = (
    "row_id bigint, contract string, fee_eth double, allocation_eth double"
)


def allocate_rewards(
    contract_fees: DataFrame,
    rate: float = REWARD_RATE,
    min_payout_eth: float = MIN_PAYOUT_ETH,
) -> DataFrame:
    """Allocate each contract ``rate`` times its fees, ranked from 0 by descending payout.

    Payouts below ``min_payout_eth`` are dropped, not redistributed.
    """
    fee_eth = wei_to_eth(total_fee())
    payouts = contract_fees.select(
        "contract", fee_eth.alias("fee_eth"), (fee_eth * rate).alias("allocation_eth")
    ).filter(col("allocation_eth") >= min_payout_eth)
    ranked = with_position(payouts, [desc("allocation_eth"), "contract"])
    return ranked.select((col("position") - 1).alias("row_id"), *payouts.columns)


def publish_allocations(
    allocations: DataFrame, folder: str, version: str | None = None
) -> str:
    """Write ``allocations.csv``, or ``allocations_v<version>.csv``, and return its path.

    Published allocations are never overwritten. Republishing the same payouts is a no-op, and
    different payouts require a new version.
    """
    name = versioned_name("allocations", version)
    spark = allocations.sparkSession
    path = f"{folder}/{name}"
    if not FileSystemClient(spark, folder).exists(path):
        return write_csv_folder(allocations, folder, name)
    published = read_allocations(spark, path).selectExpr(
        "contract", "allocation_eth AS published"
    )
    is_close = (
        F.abs(col("allocation_eth") - col("published"))
        <= 1e-9 * F.abs("published") + 1e-18
    )
    if (
        not allocations.join(published, "contract", "full")
        .filter(~is_close.eqNullSafe(True))
        .isEmpty()
    ):
        raise FileExistsError(
            f"{path} lists other payouts; publish these under a new version"
        )
    return path


def read_allocations(spark: SparkSession, path: str) -> DataFrame:
    """Read published allocations."""
    return read_csv(spark, path, ALLOCATIONS_SCHEMA)
