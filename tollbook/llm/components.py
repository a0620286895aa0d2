"""Connected components of document links, using task-local union-find and iterative joins."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tollbook.llm.arrays import rebatch_by_key
from tollbook.skew import join_skewed
from tollbook.sources.scratch import IterationStore

LINK_SCHEMA = "node long, root long"


class UnionFind:
    """Union-find over the ids in ``members``, which are addressed by their index in that array."""

    def __init__(self, members: np.ndarray) -> None:
        self._ids, self._numbers = np.unique(members, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of members."""
        left = self._numbers[left]
        right = self._numbers[right]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return a link from each non-root ``node`` to its ``root``, the smallest id in its set."""
        roots = self._ids[self._roots]
        is_non_root = roots != self._ids
        return pa.record_batch(
            {"node": self._ids[is_non_root], "root": roots[is_non_root]}
        )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return one link from each non-root node to the smallest id in its connected component.

    Input links must satisfy ``node > root``. Each iteration merges a node's outgoing links, of
    which there are few regardless of component size, and then redirects every link to its root's
    root (pointer jumping). Path lengths halve with each iteration.
    """
    iteration_store = IterationStore()
    while True:
        by_node = links.repartition("node").sortWithinPartitions("node")
        links = iteration_store.store(by_node.mapInArrow(_union_links, LINK_SCHEMA))
        if _is_star_forest(links):
            return links
        parents = links.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        links = join_skewed(links, parents, ["root"], "left")
        links = links.selectExpr("node", "coalesce(onward, root) AS root")


def _union_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node"):
        forest = UnionFind(
            np.append(batch["node"].to_numpy(), batch["root"].to_numpy())
        )
        forest.unite(np.arange(len(batch)), np.arange(len(batch)) + len(batch))
        yield forest.links()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one outgoing link and no root has any."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, leaves, is_root)"
    )
    role_counts = endpoints.groupBy("id").agg(
        expr("sum(leaves) + max(is_root) AS n_roles")
    )
    return role_counts.agg(count_if(col("n_roles") > 1)).first()[0] == 0
