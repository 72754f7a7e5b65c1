"""Executor-side graph functions that process bounded batches of edges."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_batches(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """Label each node with the root of its connected component within the batch.

    The root is the node with the lowest hash. The hash depends on ``seed`` and is consistent
    across batches.
    """
    for edges in batches:
        nodes = pd.unique(np.concatenate([edges["source"], edges["target"]]))
        nodes = pd.Index(
            nodes[np.argsort(pd.util.hash_array(pd.util.hash_array(nodes) + seed))]
        )
        source = nodes.get_indexer(edges["source"])
        target = nodes.get_indexer(edges["target"])
        root = np.arange(len(nodes))
        while (root[source] != root[target]).any():
            endpoint_roots = root[source], root[target]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})
