"""Batch entry points that run each graph job over all calls in the feeds in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.graph.communities import detect_communities, fees_by_community
from tollbook.graph.connectivity import (
    find_connected_components,
    find_strongly_connected_components,
)
from tollbook.graph.edges import build_call_edges
from tollbook.graph.pagerank import pagerank
from tollbook.graph.reach import find_nearest_named_contracts
from tollbook.operators.attribution import contract_fees_for_join
from tollbook.sources.feeds import Feeds


def call_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return caller-to-callee edges with call counts and steps."""
    feeds = Feeds(spark, data_dir)
    return build_call_edges(
        feeds.gathered_calls("caller", "contract", "tx_hash", "steps")
    )


def contract_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's PageRank score. The scores sum to 1."""
    return pagerank(call_graph_edges(spark, data_dir))


def contract_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components, which reveal isolated groups of contracts."""
    return find_connected_components(call_graph_edges(spark, data_dir))


def contract_call_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of contracts that form direct or indirect call cycles."""
    return find_strongly_connected_components(call_graph_edges(spark, data_dir))


def named_contract_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's nearest named caller, direct or transitive."""
    names = Feeds(spark, data_dir).read("contract_names")
    return find_nearest_named_contracts(call_graph_edges(spark, data_dir), names)


def contract_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of contracts and accounts that mostly call each other."""
    return detect_communities(call_graph_edges(spark, data_dir))


def ecosystem_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attributed fees, which determine rewards, by community."""
    fees = contract_fees_for_join(Feeds(spark, data_dir))
    return fees_by_community(contract_communities(spark, data_dir), fees)
