"""Connected components, and grouping of routes by shared providers."""

from itertools import count

from pyspark.sql import DataFrame

from routerisk.functions.expressions import aliased_exprs, present
from routerisk.operators.staging import checkpoint, stage, stage_with
from routerisk.sources.folders import Folder


def connected_components(edges: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Map each `node` of the undirected `edges` (`a`, `b`) to the representative node of its `component`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Every node merges into the neighbour with the
    lowest hash, and edges between merged nodes are dropped. The graph never grows, and is fully contracted in an
    expected logarithmic number of iterations, even for long chains. Each ordering is used for two iterations,
    which contracts a star of any size; the first ordering is by node ID. Nodes with only self-loops are
    omitted. If a temporary `folder` is given, the result is valid only while that folder exists.
    """
    mappings = []
    for iteration in count():
        edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = stage_with(edges, folder, n_edges="count(*)")
        if not metrics["n_edges"]:
            break
        order_expr = (
            "neighbour" if iteration < 2 else f"xxhash64({iteration // 2}, neighbour)"
        )
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        # Stage the mapping so AQE can split partitions skewed by high-degree nodes in the joins below.
        mapping = stage(
            neighbours.groupBy("node").agg(
                *aliased_exprs(component=f"min_by(neighbour, {order_expr})")
            ),
            folder,
        )
        mappings.append(mapping)
        edges = (
            edges.join(mapping.toDF("a", "merged_a"), "a")
            .join(mapping.toDF("b", "merged_b"), "b")
            .selectExpr("merged_a AS a", "merged_b AS b")
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "merged_into"), "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return components


def shared_provider_groups(payments: DataFrame) -> DataFrame:
    """Group routes transitively by shared providers, and return each route's group and that group's size.

    Each provider is linked to the route's lowest provider ID, so components are computed on a provider graph
    with one edge per (route, provider) rather than one per pair of routes.
    """
    links = checkpoint(
        payments.filter(present("route_id", "provider_id"))
        .groupBy("route_id", "provider_id")
        .agg(*aliased_exprs(n_payments="count(*)"))
        .selectExpr(
            "*", "min(provider_id) OVER (PARTITION BY route_id) AS first_provider"
        )
    )
    components = connected_components(
        links.selectExpr("provider_id AS a", "first_provider AS b")
    )
    members = checkpoint(
        links.join(
            components.toDF("provider_id", "component"), "provider_id", "left"
        ).selectExpr(
            "* EXCEPT (component)", "coalesce(component, provider_id) AS component"
        )
    )
    groups = members.groupBy("component").agg(
        *aliased_exprs(
            group_id="min(route_id)",
            n_routes="count_if(provider_id = first_provider)",
            n_providers="count(DISTINCT provider_id)",
            n_payments="sum(n_payments)",
        )
    )
    routes = members.filter("provider_id = first_provider").select(
        "route_id", "component"
    )
    return routes.join(groups, "component").drop("component")
