"""Connected components of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelflow.llm.tables import ensure_checkpoints
from parcelflow.operators.graph import linked_components


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link in ``links(a, b)``; the component is its smallest node.

    An empty link table gives an empty result.
    """
    ensure_checkpoints(links.sparkSession)
    return linked_components(links)
