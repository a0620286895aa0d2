"""Build feed rows for tests and write them as Parquet files."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollbook.sources.schemas import FEED_SCHEMAS

GENESIS_TIME = datetime(2024, 1, 30, 22, tzinfo=UTC)
ETH = 10**18
SAMPLE_BUILTINS = {"pedersen_builtin": 1}


def block_time(block):
    return GENESIS_TIME + timedelta(hours=7 * block)


def make_call(
    trace_id, steps=10, contract="0xa", builtins=None, late=timedelta(0), **overrides
):
    """Build a call row, deriving its block and transaction from ``trace_id`` unless overridden."""
    block = (
        overrides["block_number"]
        if "block_number" in overrides
        else int(trace_id.split("_")[0])
    )
    block_timestamp = overrides.get("block_time", block_time(block))
    return {
        "trace_id": trace_id,
        "chain_id": "mainnet",
        "block_number": block,
        "block_time": block_timestamp,
        "tx_hash": "0x" + "e".join(trace_id.split("_")[:2]),
        "trace_type": "CALL",
        "contract": contract,
        "function": "run",
        "execution_resources": {"n_steps": steps, "builtin_instance_counter": builtins},
        "indexed_at": block_timestamp + late,
        **overrides,
    }


def make_transaction(
    block, index=0, fee=ETH, builtins=SAMPLE_BUILTINS, steps=10, **overrides
):
    """Build the transaction row for calls whose trace IDs start with ``<block>_<index>``."""
    block_timestamp = overrides.get("block_time", block_time(block))
    return {
        "tx_hash": f"0x{block}e{index}",
        "chain_id": "mainnet",
        "block_number": block,
        "tx_index": index,
        "block_time": block_timestamp,
        "tx_type": "INVOKE",
        "sender": "0x5e",
        "tx_status": "SUCCEEDED",
        "actual_fee": None if fee is None else Decimal(fee),
        "execution_resources": {"n_steps": steps, "builtin_instance_counter": builtins},
        "indexed_at": block_timestamp,
        **overrides,
    }


def make_storage_diff(address, *entries):
    """Build a contract's storage diff from (key, value) pairs."""
    return {
        "address": address,
        "storage_entries": [{"key": k, "value": v} for k, v in entries],
    }


def make_diff_with_keys(address, n_keys):
    """Build a storage diff with ``n_keys`` distinct keys."""
    return make_storage_diff(address, *((hex(key), "0x1") for key in range(n_keys)))


def update(block, *diffs, **overrides):
    return {
        "block_number": block,
        "fetched_at": block_time(block),
        "state_diff": {"storage_diffs": list(diffs)},
        **overrides,
    }


def make_block_header(block, tx_count=1, gas_price=10**11, **overrides):
    return {
        "block_number": block,
        "block_time": block_time(block),
        "tx_count": tx_count,
        "gas_price": gas_price,
        **overrides,
    }


def write_feeds(data_dir, **feeds):
    """Append one Parquet file to each given feed. Other feeds are created empty if missing."""
    for feed, schema in FEED_SCHEMAS.items():
        feed_dir = Path(data_dir, f"{feed}.parquet")
        if feed in feeds or not feed_dir.exists():
            feed_dir.mkdir(parents=True, exist_ok=True)
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            table = pa.Table.from_pylist(list(feeds.get(feed, [])), arrow_schema)
            pq.write_table(table, feed_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)
