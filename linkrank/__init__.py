"""linkrank: link analysis of large weighted, directed graphs on Spark DataFrames.

Graphs are edge tables ``graph_id, src, dst, weight`` plus node sets ``graph_id, id``.
The package ingests raw edge-list text, offers sparse matrix and vector operators, and
ranks nodes by weighted PageRank with damping, dangling-node redistribution,
per-graph convergence checks, traces, snapshots and restartable runs.
"""

__version__ = "0.1.0"
