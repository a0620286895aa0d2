"""Test parsing of external JSON responses. All malformed payloads here are synthetic."""

import json

from tests.support.awkward import make_rpc_response
from tests.support.rows import make_diff_with_keys
from tollbook.plans.refetches import parse_responses


def make_response_with_diffs(storage_diffs):
    return json.dumps({"result": {"state_diff": {"storage_diffs": storage_diffs}}})


STATUS_BY_RESPONSE = {
    make_rpc_response(): "ok",
    make_rpc_response(
        make_diff_with_keys("0xa", 2),
        None,
        {},
        {"storage_entries": [None, {}], "extra": [1]},
    ): "ok",
    '{"error": null, "Error": 1, "result": {"state_diff": {"storage_diffs": []}}}': "ok",
    '{"result": {"error": 1, "state_diff": {"storage_diffs": []}}}': "ok",
    '{"error": ""}': "node_error",
    '{"error": false}': "node_error",
    '{"result": [1, {"a": 2}], "error": {"code": 1}}': "node_error",
    "{}": "no_result",
    '{"result": 5}': "no_result",
    '{"result": ""}': "no_result",
    '{"result": [{"error": 1}]}': "no_result",
    '{"Result": {"state_diff": {"storage_diffs": []}}}': "no_result",
    make_response_with_diffs(None): "no_result",
    make_response_with_diffs(""): "corrupt",
    make_response_with_diffs("[]"): "corrupt",
    make_response_with_diffs({"address": "0xa"}): "corrupt",
    make_response_with_diffs([1]): "corrupt",
    make_response_with_diffs([[]]): "corrupt",
    make_response_with_diffs([{"address": {"a": 1}}]): "corrupt",
    make_response_with_diffs(
        [{"address": "0xa", "storage_entries": {"key": "0x1"}}]
    ): "corrupt",
    make_response_with_diffs(
        [{"address": "0xa", "storage_entries": ["0x1"]}]
    ): "corrupt",
    make_response_with_diffs(
        [{"address": "0xa", "storage_entries": [{"key": "0x1", "value": 2}]}]
    ): "corrupt",
    make_rpc_response()[:-1]: "corrupt",
    make_rpc_response() + make_rpc_response(): "corrupt",
    f"[{make_rpc_response()}]": "corrupt",
    '{"error": {"code": 1}, "id"': "corrupt",
    None: "corrupt",
}


def test_responses_are_classified_by_first_matching_outcome(spark):
    parsed_df = parse_responses(
        spark.createDataFrame([(body,) for body in STATUS_BY_RESPONSE], "body string")
    )
    rows = parsed_df.collect()
    assert {row.body: row.outcome for row in rows} == STATUS_BY_RESPONSE
    assert all((row.storage_diffs is not None) == (row.outcome == "ok") for row in rows)
