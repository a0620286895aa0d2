"""Resolve contract addresses to human-readable names.

``names`` arguments hold the rows of a names file: ``row_id``, ``contract`` and ``names``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from tollbook.functions.addresses import canonical_address, padded_address
from tollbook.functions.json_text import is_json_object, parse_object, variant_text

LOOKUP_LIMIT = 1000
FAILED_LOOKUP = "ERROR"
UNNAMED = "0"


def is_usable_name() -> Column:
    """Check that ``names`` is not null, empty or ``FAILED_LOOKUP``."""
    return col("names").isNotNull() & ~col("names").isin("", FAILED_LOOKUP)


def name_tag() -> Column:
    """Parse a block explorer response into a name, null if untagged, or ``FAILED_LOOKUP``."""
    tag = variant_text(parse_object("body", "name_tag variant")["name_tag"])
    name = when(is_json_object("body"), nullif(tag, lit("")))
    return when(col("status_code") == 200, name).otherwise(FAILED_LOOKUP)


def limit_contracts(contracts: DataFrame, limit: int = LOOKUP_LIMIT) -> DataFrame:
    """Return the first ``limit`` rows of a contract list."""
    return contracts.orderBy("row_id").limit(limit)


def look_up_names(
    contracts: DataFrame, responses: DataFrame, limit: int = LOOKUP_LIMIT
) -> DataFrame:
    """Add ``names`` to the first ``limit`` contracts from the latest response for each address.

    Remaining rows are kept with a null name. A missing response counts as a failed lookup.
    """
    lookup_keys = limit_contracts(contracts, limit).select(
        "row_id", padded_address("contract").alias("address")
    )
    # Each of the three broadcast sides has at most ``limit`` rows.
    latest_responses = (
        responses.join(broadcast(lookup_keys), "address", "left_semi")
        .groupBy("address")
        .agg(max_by(struct("status_code", "body"), "response_id").alias("response"))
        .select("address", "response.*")
    )
    resolved = lookup_keys.join(broadcast(latest_responses), "address", "left").select(
        "row_id", name_tag().alias("names")
    )
    return contracts.join(broadcast(resolved), "row_id", "left")


def first_name_per_address(names: DataFrame) -> DataFrame:
    """Deduplicate by exact address string, keeping the first row even if it has no name."""
    return names.groupBy("contract").agg(min_by("names", "row_id").alias("names"))


def first_usable_names(names: DataFrame) -> DataFrame:
    """Return the first usable name for each canonical address that has one."""
    usable = names.filter(is_usable_name())
    return first_name_per_address(
        usable.withColumn("contract", canonical_address("contract"))
    )


def label_contracts(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``names`` by exact address: ``UNNAMED`` if unlisted, null if listed without a name."""
    lookup = first_name_per_address(names).withColumn("_listed", lit(True))
    label = when(col("_listed"), nullif("names", lit(""))).otherwise(UNNAMED)
    return df.join(lookup, "contract", "left").select(*df.columns, label.alias("names"))


def merge_names(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``first_usable_names`` output into ``existing``, adding each contract's ``change``."""
    joined = existing.withColumnRenamed("names", "previous_name").join(
        updates, "contract", "full"
    )
    change_type = (
        when(col("previous_name").isNull(), "insert")
        .when(col("names") != col("previous_name"), "update")
        .otherwise("keep")
    )
    current_name = coalesce("names", "previous_name").alias("names")
    return joined.select(
        "contract", current_name, "previous_name", change_type.alias("change")
    )
