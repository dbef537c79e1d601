"""Entity resolution: cluster contacts that are transitively linked by shared identifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerlift.entities import TableLoader
from ledgerlift.functions.cells import ascii_lower
from ledgerlift.functions.sql import literal, stack_rows
from ledgerlift.operators.frames import aggregate, union_all
from ledgerlift.operators.masters import union_contacts
from ledgerlift.operators.skew import lookup
from ledgerlift.storage import IterationTables

_MOBILE_DIGITS = "regexp_replace(mobile, '[^0-9]', '')"

# Match keys for linking contacts. Each is null if the value is too malformed to identify a party.
IDENTIFIERS = {
    "id": "CAST(contact_id AS string)",
    "tax id": f"IF(length(gstin) = 15, {ascii_lower('gstin')}, NULL)",
    "email": f"IF(contains(email, '@'), {ascii_lower('email')}, NULL)",
    "mobile": f"IF(length({_MOBILE_DIGITS}) >= 8, {_MOBILE_DIGITS}, NULL)",
}


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Map each ``node`` to the minimum node of its connected component, returned as ``low``.

    ``edges`` link a ``node`` to a smaller one, ``low``, within the ``scope`` columns. The minimum
    node of a component has no row in the result. Uses the alternating large-star/small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): path
    lengths halve with each iteration, and the number of edges never grows.
    """
    node_key = [*scope, "node"]

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return aggregate(df, node_key, lowest="min(low)")

    def has_converged(df: DataFrame) -> bool:
        endpoints = df.selectExpr(
            *scope, "stack(2, node, true, low, false) AS (vertex, points)"
        )
        vertices = aggregate(
            endpoints, [*scope, "vertex"], points="bool_or(points)", links="count(*)"
        )
        return vertices.filter("points AND links > 1").isEmpty()

    iterations = IterationTables(edges.sparkSession)
    edges = iterations.stage(edges.distinct())
    while not has_converged(edges):
        next_hops = get_min_neighbours(edges).withColumnRenamed("node", "low")
        large_star = lookup(edges, next_hops, [*scope, "low"]).selectExpr(
            *node_key, "coalesce(lowest, low) AS low"
        )
        min_neighbours = get_min_neighbours(large_star)
        relinked = lookup(large_star, min_neighbours, node_key).selectExpr(
            *scope, "low AS node", "lowest"
        )
        small_star = union_all([relinked.filter("node <> lowest"), min_neighbours])
        edges = iterations.stage(
            small_star.withColumnRenamed("lowest", "low").distinct()
        )
    return edges


def cluster_parties(load_clean: TableLoader) -> DataFrame:
    """Return each contact row with its cluster's minimum row ID, size and distinct name count.

    Rows that share an identifier are linked to the first such row rather than pairwise.
    """
    scope = ("party_type", "company_id")
    contacts = union_contacts(load_clean)
    unpivot_expr = stack_rows(
        "kind, value", [(literal(k), value) for k, value in IDENTIFIERS.items()]
    )
    identifiers = contacts.selectExpr(*scope, "row_id AS node", unpivot_expr).filter(
        "value IS NOT NULL"
    )
    join_key = [*scope, "kind", "value"]
    edges = lookup(
        identifiers,
        aggregate(identifiers, join_key, low="min(node)"),
        join_key,
        how="inner",
    )
    roots = connected_components(
        edges.filter("node > low").select(*scope, "node", "low"), scope
    )

    members = contacts.join(
        roots.withColumnRenamed("node", "row_id"), [*scope, "row_id"], "left"
    ).selectExpr(
        "party_type",
        "row_id",
        "company_id",
        "coalesce(low, row_id) AS cluster_row",
        "party_name",
    )
    cluster_key = [*scope, "cluster_row"]
    sizes = aggregate(
        members,
        cluster_key,
        cluster_size="count(*)",
        ledger_names="count(DISTINCT party_name)",
    )
    return lookup(members.drop("party_name"), sizes, cluster_key)
