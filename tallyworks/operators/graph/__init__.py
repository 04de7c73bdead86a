"""Exact algorithms on undirected graphs, implemented as iterative joins and aggregations.

The input is an edge list: one row per edge, with two distinct integer endpoints in columns
`a` and `b`. Results have one row per `node`; callers must add isolated nodes themselves.
Algorithms iterate until convergence. Each iteration is staged to shared storage, which keeps
query plans short and limits recomputation after executor loss to the current iteration.
Intermediate tables are dropped once they are no longer needed, leaving only the result.
"""

from tallyworks.operators.graph.centrality import core, influence
from tallyworks.operators.graph.communities import closest_ties
from tallyworks.operators.graph.connectivity import components, groups
from tallyworks.operators.graph.links import degrees, neighbours
from tallyworks.operators.graph.paths import distances

__all__ = [
    "closest_ties",
    "components",
    "core",
    "degrees",
    "distances",
    "groups",
    "influence",
    "neighbours",
]
