"""Build the call graph and assign integer node ids for iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    monotonically_increasing_id,
    xxhash64,
)

from tollbook.functions.addresses import canonical_address
from tollbook.functions.hex_text import packed, unpack_hex_columns
from tollbook.operators.calltree import filter_execution_calls
from tollbook.skew import join_skewed, with_group_totals
from tollbook.sources.scratch import materialize


def build_call_edges(calls: DataFrame) -> DataFrame:
    """Aggregate calls, transactions, steps and block range per ``caller`` and ``callee``.

    Only execution calls between different contracts are included, so fee payments add no edges.
    """
    endpoints = {
        "caller": canonical_address("caller"),
        "callee": canonical_address("contract"),
    }
    cross_contract_calls = (
        filter_execution_calls(calls).withColumns(endpoints).filter("caller != callee")
    )
    edges = (
        packed(cross_contract_calls)
        .groupBy("caller", "callee")
        .agg(
            count("*").alias("n_calls"),
            count_distinct("tx_hash").alias("n_transactions"),
            F.sum("steps").alias("inclusive_steps"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )
    return unpack_hex_columns(edges)


def aggregate_messages(
    state: DataFrame, arcs: DataFrame, *aggregations: Column
) -> DataFrame:
    """Send each ``node``'s state along its outgoing arcs and aggregate by destination node.

    A hub's outgoing arcs are split across tasks, and its incoming messages are partially
    aggregated before the shuffle.
    """
    messages = join_skewed(arcs, state.withColumnRenamed("node", "src"), ["src"])
    return messages.groupBy(col("dst").alias("node")).agg(*aggregations)


@dataclass(frozen=True)
class IndexedGraph:
    """Materialized ``nodes`` (``contract``, ``node``) and ``arcs`` (``src``, ``dst``, ``n_calls``).

    Iterations shuffle eight-byte ids instead of addresses. The ids are unique and non-negative,
    and their order is independent of the graph's topology.
    """

    nodes: DataFrame
    arcs: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> IndexedGraph:
        """Build an indexed graph from the output of ``build_call_edges``."""
        edges = materialize(edges.select("caller", "callee", "n_calls"))
        contracts = edges.select(explode(array("caller", "callee")).alias("contract"))
        hash_sorted = contracts.distinct().sortWithinPartitions(xxhash64("contract"))
        nodes = materialize(
            hash_sorted.withColumn("node", monotonically_increasing_id())
        )
        arcs = join_skewed(edges, nodes.toDF("caller", "src"), ["caller"])
        arcs = join_skewed(arcs, nodes.toDF("callee", "dst"), ["callee"])
        return cls(nodes, materialize(arcs.select("src", "dst", "n_calls")))

    def name_groups(
        self, groups: DataFrame, label_col: str, size_col: str
    ) -> DataFrame:
        """Map (``node``, ``group``) to contracts with their group's smallest address and size."""
        members = self.nodes.join(groups, "node").select("contract", "group")
        aggregations = {label_col: F.min("contract"), size_col: count("*")}
        return with_group_totals(members, ["group"], aggregations).drop("group")
