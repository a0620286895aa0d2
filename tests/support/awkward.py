"""A small, fully synthetic test chain covering every edge case that the feeds allow."""

import json
import random
from datetime import timedelta

from tests.support.rows import (
    ETH,
    block_time,
    make_call,
    make_storage_diff,
    make_block_header,
    make_transaction,
    update,
    make_diff_with_keys,
)
from tollbook.pricing import BUILTIN_GAS

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    " padded ",
    " ",
    "\ttab",
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "ends\n",
    "#hash",
    "café",
    "café",
    "\U0001f9ed",
    '"',
    '""',
    '"\0',
    "null",
    "0",
]


def make_edge_case_feeds(seed=5):
    """Return edge case rows for every feed, keyed by feed name."""
    rng = random.Random(seed)
    feeds = _random_blocks(rng, range(20, 140, 3))
    for feed, rows in _make_edge_case_blocks().items():
        feeds[feed] += rows
    for feed in ("traces", "chain_transactions", "state_updates"):
        feeds[feed] += rng.choices(feeds[feed], k=len(feeds[feed]) // 5)
        rng.shuffle(feeds[feed])
    return (
        feeds | _make_name_feeds(rng) | {"state_refetches": _make_refetched_responses()}
    )


def make_rpc_response(*diffs):
    """Return the JSON body of a successful RPC response from the node."""
    return json.dumps(
        {"id": 1, "result": {"state_diff": {"storage_diffs": list(diffs)}}}, indent=1
    )


def _random_hex_format(rng, number):
    return rng.choice([f"0x{number:x}", f"0x{number:064x}", f"0x{number:08X}"])


def _random_builtin_counts(rng):
    keys = rng.sample(
        [*BUILTIN_GAS, "arena_builtin", "Pedersen_builtin"], rng.randrange(5)
    )
    return rng.choice(
        [None, *[{key: rng.choice([None, 0, 1, 7, 300]) for key in keys}] * 6]
    )


def _random_call_tree(rng, path, caller, contract, depth):
    indexing_delay = rng.choice(
        [*[timedelta(seconds=9)] * 6, HOUR, HOUR + MICROSECOND, 80 * HOUR, -2 * HOUR]
    )
    if rng.random() > 0.06:
        yield make_call(
            path,
            steps=rng.choice([None, 0, *[rng.randrange(9000 // (depth + 1) ** 2)] * 9]),
            contract=_random_hex_format(rng, contract),
            caller=rng.choice([None, "0x99", *[_random_hex_format(rng, caller)] * 9]),
            function=rng.choice(
                [None, "", "?", "a;b", "a", "b", "swap", "Swap", "swap "]
            ),
            trace_type=rng.choice([None, "CALL", "DELEGATE"]),
            builtins=_random_builtin_counts(rng),
            late=indexing_delay,
        )
    for segment in rng.sample(
        ["0", "1", "2", "10", "v", "f"], rng.randrange(max(5 - depth, 1))
    ):
        yield from _random_call_tree(
            rng, f"{path}_{segment}", contract, rng.randrange(14), depth + 1
        )


def _random_blocks(rng, blocks):
    feeds = {
        "traces": [],
        "chain_transactions": [],
        "state_updates": [],
        "block_headers": [],
    }
    for block in blocks:
        n_transactions = rng.randrange(4)
        for index in range(n_transactions):
            sender = rng.randrange(12, 24)
            feeds["traces"] += _random_call_tree(rng, f"{block}_{index}", 0, sender, 0)
            feeds["chain_transactions"].append(
                make_transaction(
                    block,
                    index,
                    fee=rng.choice([None, 0, *[rng.randrange(ETH // 10)] * 6]),
                    builtins=_random_builtin_counts(rng),
                    steps=rng.choice([None, 500]),
                    sender=rng.choice([None, *[_random_hex_format(rng, sender)] * 9]),
                )
            )
        entries = [
            (key, value)
            for key in ("0x1", "0x01", None)
            for value in ("0x0", "0x7", None)
        ]
        diffs = [
            make_storage_diff(
                _random_hex_format(rng, rng.randrange(5)),
                *rng.choices(entries, k=rng.randrange(4)),
            )
            for _ in range(rng.randrange(5))
        ]
        fetched_at = block_time(rng.choice([block, block, 170]))
        feeds["state_updates"].append(update(block, *diffs, fetched_at=fetched_at))
        gas_price = rng.choice([None, 0, *[rng.randrange(10**12, 10**13)] * 6])
        block_timestamp = block_time(rng.choice([block, block, 150 - block]))
        feeds["block_headers"].append(
            make_block_header(
                block, n_transactions, gas_price, block_time=block_timestamp
            )
        )
    return feeds


def _make_edge_case_blocks():
    nested_calls = [
        make_call("12_0" + "_0" * n, 999 - n, hex(40 + n % 7), caller="0x28")
        for n in range(130)
    ]
    traces = [
        make_call("1_0", 100, "0x000"),
        make_call("1_0", 7, "0xbad", chain_id="testnet", tx_hash="0x7e57"),
        make_call("1_1", 7, "0xbad", chain_id="Mainnet", tx_hash="0x7e58"),
        make_call("3_0"),
        make_call("4_0", contract="0xc1"),
        make_call("5_0", -32, "0xc2"),
        make_call("6_0", contract="0xc3", execution_resources=None),
        make_call("7_0", contract="0xc4"),
        make_call("8_0", contract="0xc5"),
        make_call("9_0", 50, "0xd1", late=HOUR),
        make_call("9_1", 50, "0xd2", late=HOUR + MICROSECOND),
        make_call("9_2", 50, "0x" + "f" * 70, late=-HOUR),
        *(
            make_call(path, 30 - len(path), block_number=11)
            for path in ("11", "11_0", "11_0_vf", "v")
        ),
        *(
            make_call(path, 3, block_number=11)
            for path in ("11_0_", "11_0__1", "_1", "11_V", "v_0")
        ),
        make_call("1_0_0", block_number=11),
        *nested_calls[:60],
        *nested_calls[61:],
        make_call("2500_0", block_time=block_time(90)),
    ]
    transactions = [
        make_transaction(1, 0, 9 * ETH, steps=100),
        make_transaction(1, 1, 9 * ETH, steps=0),
        make_transaction(1, 2, chain_id="testnet"),
        make_transaction(2),
        make_transaction(3, builtins={}),
        make_transaction(3, 1, execution_resources=None),
        make_transaction(4, builtins={"arena_builtin": 4}),
        make_transaction(5),
        make_transaction(6),
        make_transaction(7, fee=None),
        *(make_transaction(9, index, 20 * ETH) for index in range(3)),
        make_transaction(10, 0, 0, block_time=block_time(9) + HOUR / 2),
        make_transaction(10, 1, 0, block_time=block_time(9) + HOUR + MICROSECOND),
        make_transaction(11, fee=3),
        make_transaction(12),
        make_transaction(2500, block_time=block_time(90)),
    ]
    diff_with_nulls = {
        "address": "0xe1",
        "storage_entries": [None, {"key": None, "value": "0x1"}],
    }
    updates = [
        update(
            1,
            make_diff_with_keys("0x0", 2),
            make_diff_with_keys("0x00", 1),
            make_diff_with_keys("0xdead", 1),
            make_storage_diff("0xe0"),
        ),
        update(
            3,
            None,
            make_diff_with_keys(None, 2),
            {"address": "0xe2", "storage_entries": None},
            diff_with_nulls,
        ),
        update(4, make_diff_with_keys("0xc1", 1)),
        update(5),
        update(6, make_diff_with_keys("0xc3", 2)),
        update(7, make_diff_with_keys("0xe3", 1), error=""),
        update(8, state_diff=None, error="timed out"),
        update(10, state_diff=None),
        update(11, state_diff={"storage_diffs": None}),
        update(2500, make_diff_with_keys("0x0", 1)),
    ]
    headers = [make_block_header(block) for block in (*range(0, 12), 14, 260)] + [
        make_block_header(15, tx_count=0)
    ]
    return {
        "traces": traces,
        "chain_transactions": transactions,
        "state_updates": updates,
        "block_headers": headers,
    }


def _make_refetched_responses():
    # The truncated and non-JSON bodies are deliberately corrupted for the tests.
    responses = [
        (1, 5, make_rpc_response(make_diff_with_keys("0x0", 1))),
        (1, 4, make_rpc_response(make_diff_with_keys("0xf0", 9))),
        (1, 6, make_rpc_response(make_diff_with_keys("0xf0", 9))[:-3]),
        (6, 1, make_rpc_response()),
        (8, 1, make_rpc_response(make_diff_with_keys("0xf1", 1))),
        (9, 1, make_rpc_response(make_diff_with_keys("0xf2", 1))),
        (
            9,
            1,
            make_rpc_response(
                make_diff_with_keys("0x0F3", 2),
                make_diff_with_keys("0xf3", 1),
                None,
                {"address": "0xf4"},
            ),
        ),
        (
            10,
            1,
            '{"error": {"code": 1}, "result": {"state_diff": {"storage_diffs": []}}}',
        ),
        (10, 2, '{"error": null, "result": null}'),
        (11, 1, "<html>busy</html>"),
        (11, 2, ""),
        (11, 3, None),
        (3100, 1, make_rpc_response(make_diff_with_keys("0xf5", 1))),
    ]
    return [
        {
            "response_id": n,
            "block_number": block,
            "fetched_at": block_time(fetched_at_block),
            "body": body,
        }
        for n, (block, fetched_at_block, body) in enumerate(responses)
    ]


def _make_name_feeds(rng):
    texts = [*EDGE_CASE_TEXTS, None, "", "ERROR", "shared", "shared"]
    contract_names = [(hex(n), text) for n, text in enumerate(texts)]
    contract_names += [
        (_random_hex_format(rng, rng.randrange(30)), rng.choice(texts))
        for _ in range(30)
    ]
    top_contracts = [hex(n) for n in range(40)] + [
        "0x00a",
        "0xA",
        "0x1",
        "0x" + "f" * 70,
    ]
    top_contracts += [hex(n) for n in range(5000, 6000)]

    # The last few bodies are deliberately malformed for the tests.
    bodies = [json.dumps({"name_tag": text}) for text in reversed(texts)]
    bodies += [
        '{"name_tag": 7}',
        '{"name_tag": {"a": "b"}}',
        '{"code": {"name_tag": "deep"}}',
    ]
    bodies += [
        '{"Name_Tag": "x"}',
        '[{"name_tag": "x"}]',
        '{"name_tag": "cut", "a',
        "",
        None,
    ]
    bodies += ['{"name_tag": "x"} more', "{'name_tag': 'x'}"]
    responses = [(f"0x{n:064x}", 200, body) for n, body in enumerate(bodies)]
    valid_body = '{"name_tag": "good"}'
    responses += [(f"0x{38:064x}", 200, valid_body), (f"0x{38:064x}", 429, valid_body)]
    responses += [(f"0x{39:064x}", 500, None), (f"0x{39:064x}", 200, valid_body)]
    responses += [
        (f"0x{5999:064x}", 200, valid_body),
        ("0x" + "f" * 70, 200, valid_body),
    ]
    return {
        "contract_names": [
            {"row_id": n, "contract": contract, "names": name}
            for n, (contract, name) in enumerate(contract_names)
        ],
        "top_contracts": [
            {"row_id": 2 * n, "contract": c} for n, c in enumerate(top_contracts)
        ][::-1],
        "name_responses": [
            {"response_id": n, "address": address, "status_code": status, "body": body}
            for n, (address, status, body) in enumerate(responses)
        ],
        "contract_labels": [
            {"contract": hex(n), "category": "account" if n >= 14 else "token"}
            for n in range(22)
        ],
    }
