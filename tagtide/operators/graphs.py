"""Root finding and connected components using iterative joins.

Each pass is materialized to the shared directory, and there is no limit on graph depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.functions.columns import alias_columns
from tagtide.operators.basic import union_all
from tagtide.operators.skew import skew_join
from tagtide.workspace import materialize

_JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame, scope_keys: Sequence[str] = ()) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node`` by following its ``parent`` links.

    Each parent must be a node with the same ``scope_keys`` values. Root and depth are null if the path leads
    to a cycle. Other columns are preserved.

    Uses pointer jumping: each node points to its furthest known ancestor and adopts that ancestor's pointer, so
    the number of passes is logarithmic in the depth. If any unresolved nodes have a root, the closest one is
    resolved in the next pass, so a pass that resolves nothing means all remaining paths lead to cycles.
    """
    has_parent = col("parent").isNotNull()
    initial_pointer_cols = {
        "root": coalesce("parent", "node"),
        "depth": has_parent.cast("bigint"),
        "_open": has_parent,
    }
    pointers = materialize(nodes.withColumns(initial_pointer_cols))
    resolved = []
    prev_unresolved_count = None
    unresolved_count = pointers.filter("_open").count()
    while unresolved_count not in (0, prev_unresolved_count):
        ancestors = union_all([*resolved, pointers]).filter(has_parent)
        resolved.append(pointers.filter(~col("_open")))
        pointers = pointers.filter("_open")
        for _ in range(_JUMPS_PER_PASS):
            pointers = _jump_pointers(pointers, ancestors, scope_keys)
        pointers = materialize(pointers)
        prev_unresolved_count = unresolved_count
        unresolved_count = pointers.filter("_open").count()

    null_if_cyclic = {
        name: when(~col("_open"), col(name)) for name in ("root", "depth")
    }
    return union_all([*resolved, pointers.withColumns(null_if_cyclic)]).drop("_open")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge (``a``, ``b``) in both directions as (``node``, ``other``). Other columns are preserved."""
    directions = array(
        struct(*alias_columns(node="a", other="b")),
        struct(*alias_columns(node="b", other="a")),
    )
    return edges.select(inline(directions), "*").drop("a", "b")


def merge_with_neighbours(edges: DataFrame, cost: Column) -> DataFrame:
    """Merge each ``node`` with its lowest-``cost`` neighbour and label each resulting group with a ``root``.

    ``cost`` is evaluated on the output of :func:`symmetrize_edges`. It must define a total order over either nodes
    or edges, so that the only cycles are mutual nearest neighbours. Every group has at least two nodes.
    """
    nearest_neighbour = min_by("other", cost).alias("choice")
    selected_edges = materialize(
        symmetrize_edges(edges).groupBy("node").agg(nearest_neighbour)
    )
    reversed_edges = selected_edges.select(
        *alias_columns(node="choice", choice="node", mutual=lit(True))
    )
    is_root = col("mutual").isNotNull() & (col("node") < col("choice"))
    parent = when(~is_root, col("choice")).alias("parent")
    trees = selected_edges.join(reversed_edges, ["node", "choice"], "left").select(
        "node", parent
    )
    return find_roots(trees).select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a ``root`` that identifies its connected component.

    Nodes with only self-loops are omitted. Each pass merges every node with a neighbour chosen by hash, which at
    least halves the node count.
    """
    edges = _simplify_edges(edges)
    contractions = []
    while not contractions or not edges.isEmpty():
        hash_order = struct(xxhash64("other", lit(len(contractions))), "other")
        contractions.append(merge_with_neighbours(edges, hash_order))
        edges = _simplify_edges(
            _replace_with_root(
                _replace_with_root(edges, "a", contractions[-1]), "b", contractions[-1]
            )
        )

    roots = contractions.pop()
    for contraction in reversed(contractions):
        roots = _replace_with_root(contraction, "root", roots)
    return roots


def _jump_pointers(
    pointers: DataFrame, ancestors: DataFrame, scope_keys: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping step. ``ancestors`` excludes roots, so an unmatched pointer has reached its root."""
    ancestor_cols = alias_columns(
        root="node", _next="root", _steps="depth", _still_open="_open"
    )
    updated_cols = {
        "root": coalesce("_next", "root"),
        "depth": col("depth") + zeroifnull("_steps"),
        "_open": coalesce("_still_open", lit(False)),
    }
    joined = skew_join(
        pointers,
        ancestors.select(*scope_keys, *ancestor_cols),
        [*scope_keys, "root"],
        "left",
    )
    return joined.withColumns(updated_cols).select(*pointers.columns)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct undirected edges, excluding self-loops."""
    endpoints = alias_columns(a=least("a", "b"), b=greatest("a", "b"))
    return materialize(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _replace_with_root(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    joined = skew_join(rows, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
