"""Graph algorithms implemented as iterative joins.

Intermediate results are checkpointed to shared storage, so losing an executor costs at most a few
iterations. High-degree nodes are split across tasks, and no algorithm has a depth limit.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fieldops.operators.joins import look_up
from fieldops.sources.scratch import cached, materialize, release

EDGE_COLUMNS = ["source", "target"]

# Approximate number of a node's outgoing edges per salt bucket in a join.
EDGES_PER_PART = 4096
_LINKS_PER_TASK = 2_000_000
_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by an arbitrary member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into its minimum neighbour under a new random ordering. The graph shrinks by a constant factor
    regardless of topology, so there are O(log n) iterations, each cheaper than the last.
    """
    mappings = []
    edges = materialize(_to_undirected_edges(edges))
    while not edges.isEmpty():
        mappings.append(materialize(_find_min_neighbours(edges, step=len(mappings))))
        previous_edges = edges
        edges = materialize(_to_undirected_edges(_contract_edges(edges, mappings[-1])))
        release(previous_edges)
    if not mappings:
        return edges.toDF("node", "component")
    return reduce(
        lambda acc, mapping: _compose_component_mappings(mapping, acc),
        reversed(mappings),
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = least(*EDGE_COLUMNS).alias("source"), greatest(*EDGE_COLUMNS).alias(
        "target"
    )
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    sort_keys = [
        struct(xxhash64(lit(step), endpoint), col(endpoint).alias("node"))
        for endpoint in EDGE_COLUMNS
    ]
    return (
        edges.select(
            explode(array(EDGE_COLUMNS)).alias("node"), least(*sort_keys).alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in EDGE_COLUMNS:
        contracted = look_up(
            contracted,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            row_id=EDGE_COLUMNS,
            probe=edges,
        )
    return contracted.select("new_source", "new_target").toDF(*EDGE_COLUMNS)


def _compose_component_mappings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    composed = look_up(
        earlier, later.toDF("component", "final"), ["component"], row_id=["node"]
    )
    final_component = coalesce("final", "component").alias("component")
    composed = materialize(composed.select("node", final_component))
    release(earlier, later)
    return composed


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given one row per ``node`` with its ``parent``.

    A node is a root if its parent is null, itself or missing from the input. Nodes in a cycle, or
    leading into one, get nulls. Uses pointer jumping, which doubles the distance covered along
    the ancestor chain in each iteration.
    """
    known_parents = nodes.select(col("node").alias("parent"), lit(True).alias("known"))
    is_root = col("known").isNull() | (col("parent") == col("node"))
    pointers = materialize(
        look_up(nodes, known_parents, ["parent"], row_id=["node"]).select(
            "node",
            when(is_root, col("node")).otherwise(col("parent")).alias("ancestor"),
            (~is_root).cast("bigint").alias("depth"),
            is_root.alias("rooted"),
        )
    )
    is_resolved = col("rooted")
    resolved = pointers.filter(is_resolved)
    # Each iteration resolves at least the unresolved node nearest to each root. Once an iteration
    # resolves nothing, every remaining node is in a cycle or leads into one.
    while not pointers.filter(is_resolved).isEmpty():
        unresolved = pointers.filter(~is_resolved)
        ancestor_pointers = resolved.union(unresolved).toDF(
            "ancestor", "next", "further", "rooted"
        )
        next_pointers = look_up(
            unresolved.drop("rooted"), ancestor_pointers, ["ancestor"], row_id=["node"]
        ).select(
            "node",
            col("next").alias("ancestor"),
            (col("depth") + col("further")).alias("depth"),
            "rooted",
        )
        pointers = materialize(next_pointers)
        resolved = resolved.union(pointers.filter(is_resolved))
    rootless_nodes = pointers.filter(~is_resolved).select("node")
    rooted_nodes = resolved.select("node", col("ancestor").alias("root"), "depth")
    return rooted_nodes.unionByName(rootless_nodes, allowMissingColumns=True)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank from distinct edges with a ``weight`` column.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. Each node distributes its score
    in proportion to its edge weights. Dangling nodes (no outgoing edges) distribute theirs
    uniformly over all nodes, so scores always sum to 1. Since dangling nodes behave identically,
    they are lumped into one ``holder`` node until the last iteration (Ipsen and Selee, 2007).
    Each iteration is then a join and a sum, with no global aggregate to wait for.
    """
    edges = materialize(edges)
    degrees = materialize(_compute_weighted_degrees(edges))
    is_dangling = col("weight_out") == 0
    num_nodes, sink = degrees.agg(
        count("*"), F.min(when(is_dangling, col("node")))
    ).first()
    uniform_prob = 1 / max(num_nodes, 1)
    fan_out = when(is_dangling, num_nodes).otherwise(col("edges_out"))
    nodes = degrees.withColumns(
        {
            "holder": when(is_dangling, lit(sink)).otherwise(col("node")),
            "parts": ceil(fan_out / EDGES_PER_PART),
        }
    )
    teleport_scores = nodes.withColumn("score", lit((1 - damping) * uniform_prob))

    # Partition and sort the links once so that each iteration only shuffles the scores.
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, (edges.count() + num_nodes) // _LINKS_PER_TASK)
    links = _build_transition_links(edges, nodes, sink, uniform_prob).repartition(
        num_partitions, "source", "part"
    )
    with cached(links.sortWithinPartitions("source", "part")) as links:
        contributions, checkpoints = nodes.withColumn("score", lit(uniform_prob)), []
        for iteration in range(iterations):
            lumped_scores = contributions.groupBy("holder").agg(
                *_score_aggregates("parts")
            )
            if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                lumped_scores = materialize(lumped_scores)
                release(*checkpoints)
                checkpoints = [lumped_scores]
            contributions = teleport_scores.unionByName(
                _propagate_scores(lumped_scores, links, damping),
                allowMissingColumns=True,
            )
        scores = materialize(
            contributions.groupBy("node").agg(
                *_score_aggregates("weight_in", "weight_out")
            )
        )
    release(edges, degrees, *checkpoints)
    return scores


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    is_outgoing = col("end") == 0
    return (
        edges.select(posexplode(array(EDGE_COLUMNS)).alias("end", "node"), "weight")
        .groupBy("node")
        .agg(
            F.sum(when(is_outgoing, 0).otherwise(col("weight"))).alias("weight_in"),
            F.sum(when(is_outgoing, col("weight")).otherwise(0)).alias("weight_out"),
            count_if(is_outgoing).alias("edges_out"),
        )
    )


def _build_transition_links(
    edges: DataFrame, nodes: DataFrame, sink: object, uniform_prob: float
) -> DataFrame:
    """Return each link's transition probability (``share``), including links from the sink."""
    targets = nodes.select(col("node").alias("target"), "holder")
    sources = nodes.select(col("node").alias("source"), "weight_out", "parts")
    if sink is not None:
        sink_edges = targets.select(lit(sink).alias("source"), "target")
        edges = edges.unionByName(sink_edges, allowMissingColumns=True)
    links = look_up(edges, sources, ["source"], row_id=EDGE_COLUMNS)
    links = look_up(links, targets, ["target"], row_id=EDGE_COLUMNS, probe=edges)
    transition_prob = coalesce(try_divide("weight", "weight_out"), lit(uniform_prob))
    return links.select(
        "source",
        pmod(xxhash64("target"), "parts").alias("part"),
        col("target").alias("node"),
        "holder",
        transition_prob.alias("share"),
    )


def _propagate_scores(
    lumped_scores: DataFrame, links: DataFrame, damping: float
) -> DataFrame:
    salts = explode(sequence(lit(0), col("parts") - 1))
    return (
        lumped_scores.select(
            col("holder").alias("source"), salts.alias("part"), "score"
        )
        .join(links, ["source", "part"])
        .select(
            "node", "holder", (col("score") * col("share") * damping).alias("score")
        )
    )


def _score_aggregates(*node_columns: str) -> list[Column]:
    """Return aggregates that sum scores and keep the node columns, set only on teleport rows."""
    return [
        *(F.max(name).alias(name) for name in node_columns),
        F.sum("score").alias("score"),
    ]
