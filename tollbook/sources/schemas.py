"""Explicit schemas for the raw feeds. Schema inference is never used."""

RESOURCE_FIELDS = "n_steps bigint, builtin_instance_counter map<string, bigint>"

STORAGE_DIFFS_TYPE = "array<struct<address string, storage_entries array<struct<key string, value string>>>>"

FEED_SCHEMAS = {
    "traces": f"""
        trace_id string, chain_id string, block_number bigint, block_time timestamp,
        tx_hash string, trace_type string, caller string, contract string, function string,
        execution_resources struct<{RESOURCE_FIELDS}>, indexed_at timestamp""",
    "chain_transactions": f"""
        tx_hash string, chain_id string, block_number bigint, tx_index int, block_time timestamp,
        tx_type string, sender string, tx_status string, actual_fee decimal(38,0),
        execution_resources struct<{RESOURCE_FIELDS}>, indexed_at timestamp""",
    "state_updates": f"""
        block_number bigint, fetched_at timestamp,
        state_diff struct<storage_diffs {STORAGE_DIFFS_TYPE}>, error string""",
    "state_refetches": "response_id bigint, block_number bigint, fetched_at timestamp, body string",
    "block_headers": "block_number bigint, block_time timestamp, tx_count int, gas_price bigint",
    "contract_labels": "contract string, category string",
    "top_contracts": "row_id bigint, contract string",
    "name_responses": "response_id bigint, address string, status_code int, body string",
    "contract_names": "row_id bigint, contract string, names string",
}

# State update schema without the storage keys, which account for most of the data size. Spark's
# nested schema pruning cannot drop a field inside two levels of arrays.
PRUNED_UPDATES_SCHEMA = FEED_SCHEMAS["state_updates"].replace("key string, ", "")

CALL_KEY = ["block_number", "trace_id"]
