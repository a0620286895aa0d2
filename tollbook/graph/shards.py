"""Shard a graph so that community assignments can change without reshuffling its links.

Nodes are partitioned into shards by id. Each shard is one cached row that stores its nodes' links
as arrays, and is never shuffled again. Shards then exchange *messages*: unkeyed arrays of
communities and volumes, in an order that both sides derive from their shared links.

A hub is a node with too many links for one shard. Each of its links is stored in the other
endpoint's shard instead, and hubs are replicated to every shard.
"""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from tollbook.session import cached

# Pickle this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_SHARD = 1_000_000
# Minimum number of links that justifies using another core.
LINKS_PER_CORE = 20_000
# Bits reserved for a node id, leaving the high bits for a shard id or array index.
NODE_BITS = 40
NODE_MASK = (1 << NODE_BITS) - 1

NODE_ARRAYS = ("owned", "owned_degree")
ROUTE_ARRAYS = ("exported", "importer")
LINK_ARRAYS = (
    "node",
    "address_hash",
    "degree",
    "is_hub",
    "own_slot",
    "head",
    "slot",
    "weight",
)
MESSAGE_SCHEMA = "shard long, sender long, community binary, volume binary"
CANDIDATE_SCHEMA = """node long, address_hash long, degree long, community long, volume long,
    is_own boolean, weight double"""
# Sentinel sender id for the message that stores a shard's own community assignments.
LOCAL_STATE_MARKER = -1


@dataclass(frozen=True)
class ShardedGraph:
    """A graph built by ``sharded``. ``state`` messages hold every node's community assignment."""

    rows: DataFrame
    count: int
    has_hubs: bool

    def moved(self, moves: DataFrame, state: DataFrame | None = None) -> DataFrame:
        """Apply (``node``, ``community``) moves. Without ``state``, nodes start as singletons."""
        updates = moves.select(
            _shard_id("node", self.count).alias("shard"), "node", "community"
        )
        if state is not None:
            local_state = state.filter(col("sender") == LOCAL_STATE_MARKER).selectExpr(
                "shard", "community AS kept"
            )
            updates = updates.unionByName(local_state, allowMissingColumns=True)
        return self._deliver(
            updates,
            NODE_ARRAYS,
            partial(_apply_moves, n_shards=self.count),
            MESSAGE_SCHEMA,
        )

    def choices(self, state: DataFrame, total: float) -> DataFrame:
        """Return the link ``weight`` from each ``node`` to its current and best communities.

        A hub has one row per community and shard, whose weights the caller must sum. Other nodes
        with no better community share one degree-0 row per shard, whose weight sums their fits.
        """
        is_local_state = col("sender") == LOCAL_STATE_MARKER
        volumes = (
            state.filter(~is_local_state)
            .groupBy("shard")
            .applyInArrow(_sum_volumes, MESSAGE_SCHEMA)
        )
        with_volumes = volumes.union(state.filter(is_local_state))
        export = partial(_export_assignments, n_shards=self.count)
        neighbours = self._deliver(with_volumes, ROUTE_ARRAYS, export, MESSAGE_SCHEMA)
        return self._deliver(
            neighbours,
            LINK_ARRAYS,
            partial(_compute_community_weights, total=total),
            CANDIDATE_SCHEMA,
        )

    def members(self, state: DataFrame) -> DataFrame:
        """Return each ``node`` and its ``community``."""
        local_state = state.filter(col("sender") == LOCAL_STATE_MARKER)
        return self._deliver(
            local_state, NODE_ARRAYS, _decode_assignments, "node long, community long"
        )

    def _deliver(
        self,
        messages: DataFrame,
        array_cols: tuple[str, ...],
        handler: Callable,
        schema: str,
    ) -> DataFrame:
        def process_shard(row: pa.Table, incoming: pa.Table) -> pa.Table:
            return handler(
                row["shard"][0].as_py(),
                incoming,
                *(_numbers(row[name]) for name in array_cols),
            )

        receivers = self.rows.select("shard", *array_cols).groupBy("shard")
        return receivers.cogroup(messages.groupBy("shard")).applyInArrow(
            process_shard, schema
        )


@contextmanager
def sharded(links: DataFrame, nodes: DataFrame) -> Iterator[ShardedGraph]:
    """Shard a graph and cache it for the duration of a ``with`` block.

    ``links`` (``src``, ``dst``, ``weight``) has every edge in both directions and a self-loop on
    every node. ``nodes`` has each ``node``'s ``address_hash``, ``degree`` and ``n_links``.
    """
    n_links, max_links = nodes.agg(
        *(zeroifnull(agg("n_links")) for agg in (F.sum, F.max))
    ).first()
    n_cores = min(
        links.sparkSession.sparkContext.defaultParallelism, n_links // LINKS_PER_CORE
    )
    n_shards = max(n_links // LINKS_PER_SHARD + 1, n_cores)

    nodes = nodes.withColumn("is_hub", col("n_links") > LINKS_PER_SHARD).drop("n_links")
    hub_shards = when(col("is_hub"), sequence(lit(0), lit(n_shards - 1)))
    node_shards = explode(hub_shards.otherwise(F.array(_shard_id("node", n_shards))))
    hubs = broadcast(nodes.filter("is_hub").selectExpr("node AS src", "is_hub"))
    link_shard = _shard_id(expr("IF(is_hub, dst, src)"), n_shards).alias("shard")
    sharded_links = links.join(hubs, "src", "left").select(
        link_shard, "src", "dst", "weight"
    )

    array_schema = ", ".join(
        f"{name} binary" for name in (*NODE_ARRAYS, *ROUTE_ARRAYS, *LINK_ARRAYS)
    )
    groups = sharded_links.groupBy("shard").cogroup(
        nodes.withColumn("shard", node_shards).groupBy("shard")
    )
    rows = groups.applyInArrow(
        lambda link_table, node_table: _build_shard_index(
            link_table, node_table, n_shards
        ),
        f"shard long, {array_schema}",
    )
    with cached(rows.repartition(n_shards, "shard")) as cached_rows:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached_rows.count()
        yield ShardedGraph(cached_rows, n_shards, max_links > LINKS_PER_SHARD)


def _shard_id(node: Column | str, n_shards: int) -> Column:
    return pmod(node, lit(n_shards)).cast("long")


def _build_shard_index(links: pa.Table, nodes: pa.Table, n_shards: int) -> pa.Table:
    """Build a shard's row. ``head`` indexes into ``node``, and slots into incoming messages."""
    shard, nodes = nodes["shard"][0].as_py(), nodes.sort_by("node")
    src, dst, weight = (links[name].to_numpy() for name in ("src", "dst", "weight"))
    node, address_hash, degree, is_hub = (
        nodes[name].to_numpy() for name in LINK_ARRAYS[:4]
    )
    is_owned = node % n_shards == shard
    src_index = np.searchsorted(node, src)
    node_slot, dst_slot = np.split(
        _sort_nodes_by_shard(np.r_[node, dst], n_shards)[1], [len(node)]
    )

    is_non_hub_link = ~is_hub[src_index] & ~np.isin(dst, node[is_hub])
    hub_routes = np.add.outer(
        np.arange(n_shards) << NODE_BITS, node[is_hub & is_owned]
    ).ravel()
    routes = np.unique(
        np.r_[(dst % n_shards << NODE_BITS | src)[is_non_hub_link], hub_routes]
    )
    arrays = {
        "owned": node[is_owned],
        "owned_degree": degree[is_owned],
        "exported": np.searchsorted(node[is_owned], routes & NODE_MASK),
        "importer": routes >> NODE_BITS,
        "node": node,
        "address_hash": address_hash,
        "degree": degree,
        "is_hub": is_hub,
        "own_slot": node_slot,
        "head": src_index,
        "slot": dst_slot,
        "weight": np.where(src == dst, 0, weight),
    }
    return pa.table(
        {"shard": [shard]}
        | {name: [_encode_byte_planes(array)] for name, array in arrays.items()}
    )


def _apply_moves(
    shard: int, updates: pa.Table, *arrays: np.ndarray, n_shards: int
) -> pa.Table:
    """Update local assignments and send each community's partial volume to its owning shard."""
    owned, degree = arrays
    community = (
        _numbers(updates["kept"]) if "kept" in updates.column_names else owned.copy()
    )
    moved_indices = np.searchsorted(owned, updates["node"].drop_null().to_numpy())
    community[moved_indices] = updates["community"].drop_null().to_numpy()
    community_ids, group_ids = _sort_nodes_by_shard(community, n_shards)
    partial_volumes = _build_messages(
        shard, community_ids % n_shards, community_ids, _sums(group_ids, degree)
    )
    return pa.concat_tables(
        [
            _build_messages(LOCAL_STATE_MARKER, np.full(len(owned), shard), community),
            partial_volumes,
        ]
    )


def _sum_volumes(partial_volumes: pa.Table) -> pa.Table:
    """Sum partial volumes by community and return the totals to each sender."""
    partial_volumes = partial_volumes.sort_by("sender")
    group_ids = np.unique(_numbers(partial_volumes["community"]), return_inverse=True)[
        1
    ]
    volume = _sums(group_ids, _numbers(partial_volumes["volume"]))[group_ids]
    lengths = [
        (len(payload) - 1) // payload[0]
        for payload in partial_volumes["community"].to_pylist()
    ]
    receivers = np.repeat(partial_volumes["sender"].to_numpy(), lengths)
    return _build_messages(
        partial_volumes["shard"][0].as_py(), receivers, volume=volume
    )


def _export_assignments(
    shard: int, messages: pa.Table, *arrays: np.ndarray, n_shards: int
) -> pa.Table:
    """Send each node's community and community volume to the shards that link to the node."""
    export_indices, receivers = arrays
    community = _numbers(messages["community"])
    volume = _numbers(messages.sort_by("sender")["volume"])[
        _sort_nodes_by_shard(community, n_shards)[1]
    ]
    return _build_messages(
        shard, receivers, community[export_indices], volume[export_indices]
    )


def _compute_community_weights(
    shard: int, messages: pa.Table, *arrays: np.ndarray, total: float
) -> pa.Table:
    node, address_hash, degree, is_hub, node_slot, src_index, dst_slot, weight = arrays
    messages = messages.sort_by("sender")
    assignments = _numbers(messages["community"])
    volumes = _numbers(messages["volume"])
    pairs, group_ids = np.unique(
        src_index << NODE_BITS | assignments[dst_slot], return_inverse=True
    )
    node_index = pairs >> NODE_BITS
    community = pairs & NODE_MASK
    weight = _sums(group_ids, weight)
    volume = np.zeros_like(pairs)
    volume[group_ids] = volumes[dst_slot]
    is_own = community == assignments[node_slot][node_index]
    fit = weight - degree[node_index] * (
        (volume - is_own * degree[node_index]) / (total or 1)
    )

    best_fit, current_fit = np.full((2, len(node)), -np.inf)
    np.maximum.at(best_fit, node_index, fit)
    current_fit[node_index[is_own]] = fit[is_own]
    is_stable = (current_fit == best_fit) & (is_hub == 0)
    is_candidate = ~is_stable[node_index] & (
        is_own | (fit == best_fit[node_index]) | (is_hub[node_index] == 1)
    )
    node_index = node_index[is_candidate]
    columns = {
        "node": np.r_[node[node_index], -1 - shard],
        "address_hash": np.r_[address_hash[node_index], 0],
        "degree": np.r_[degree[node_index], 0],
        "community": np.r_[community[is_candidate], -1],
        "volume": np.r_[volume[is_candidate], 0],
        "is_own": np.r_[is_own[is_candidate], True],
        "weight": np.r_[weight[is_candidate], current_fit[is_stable].sum()],
    }
    return pa.table(columns)


def _decode_assignments(
    _shard: int, kept: pa.Table, owned: np.ndarray, _degree: np.ndarray
) -> pa.Table:
    return pa.table({"node": owned, "community": _numbers(kept["community"])})


def _sort_nodes_by_shard(
    nodes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``nodes`` sorted by shard and id, along with the inverse indices."""
    unique_keys, inverse = np.unique(
        nodes % n_shards << NODE_BITS | nodes, return_inverse=True
    )
    return unique_keys & NODE_MASK, inverse


def _sums(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    np.add.at(sums, group_ids, values)
    return sums


def _build_messages(
    sender: int,
    receivers: np.ndarray,
    community: np.ndarray | None = None,
    volume: np.ndarray | None = None,
) -> pa.Table:
    """Build one message per destination shard. ``receivers`` must be sorted."""
    shards, starts, lengths = np.unique(
        receivers, return_index=True, return_counts=True
    )

    def encode_payloads(values: np.ndarray | None) -> pa.Array:
        runs = map(slice, starts, starts + lengths)
        return pa.array(
            [
                None if values is None else _encode_byte_planes(values[run])
                for run in runs
            ],
            "binary",
        )

    senders = np.full(len(shards), sender)
    return pa.table(
        {
            "shard": shards,
            "sender": senders,
            "community": encode_payloads(community),
            "volume": encode_payloads(volume),
        }
    )


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Encode integers as a byte-width header, then all first bytes, all second bytes, and so on."""
    words = values.astype("<u8")
    width = (int(words.max(initial=1)).bit_length() + 7) // 8
    return bytes([width]) + words.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(payloads: pa.ChunkedArray) -> np.ndarray:
    """Decode a column of ``_encode_byte_planes`` payloads into one concatenated integer array."""
    parts = [np.zeros((0, 8), np.uint8)]
    for payload in payloads.drop_null().to_pylist():
        width = payload[0]
        length = (len(payload) - 1) // payload[0]
        parts.append(np.zeros((length, 8), np.uint8))
        parts[-1][:, :width] = (
            np.frombuffer(payload, np.uint8)[1:].reshape(width, length).T
        )
    return np.concatenate(parts).view("<i8").ravel()
