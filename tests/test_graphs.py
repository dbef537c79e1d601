"""Account hierarchy and party clustering tests with much longer chains than typical exports."""

import random
from collections import Counter

from ledgerlift.operators.clusters import connected_components
from ledgerlift.queries.reports import account_hierarchy, account_tree_balances
from ledgerlift.queries.suggestions import duplicate_party_clusters
from tests.compare import to_multiset
from tests.exports import write_export


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    shuffled = rng.sample(range(300), 300)
    edges = [(1, *pair) for pair in zip(shuffled, shuffled[1:])]
    edges += [(2, node, node + 1) for node in range(300)]
    edges += [(3, *rng.sample(range(400), 2)) for _ in range(250)]
    edges += [(4, 500, node) for node in range(200)]

    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for graph, src, dst in edges:
        low, high = sorted([find_root((graph, src)), find_root((graph, dst))])
        if low != high:
            parents[high] = low

    directed_edges = [(graph, max(nodes), min(nodes)) for graph, *nodes in edges]
    edges_df = spark.createDataFrame(directed_edges, "graph int, node long, low long")
    actual = to_multiset(connected_components(edges_df, ["graph"]))
    assert actual == Counter((*node, find_root(node)[1]) for node in parents)


def test_party_clusters_link_on_each_identifier_type_and_ignore_malformed_values(
    spark, tmp_path
):
    # The contact details are synthetic.
    customers = [
        {"contact_id": 7, "display_name": "Ash"},
        {"contact_id": 7, "gstin": "44ABCDE1234F1Z5", "display_name": "ash"},
        {"gstin": "44abcde1234f1z5", "email_id": "Ash@example.test"},
        {"email_id": "ash@example.test", "mobile_phone": "+00 555-0100"},
        {
            "mobile_phone": "005550100",
            "gstin": "44",
            "email_id": "none",
            "display_name": "Ash",
        },
        {
            "mobile_phone": "5550100",
            "gstin": "44",
            "email_id": "none",
            "display_name": "Ash",
        },
        {"contact_id": 7, "company_id": 2},
    ]
    export = write_export(
        tmp_path, customer_contacts=customers, vendor_contacts=customers[1:2]
    )
    clusters = (
        duplicate_party_clusters(spark, export)
        .orderBy("party_type", "row_id")
        .collect()
    )
    assert [row[3:] for row in clusters] == [
        *[(1, 5, 2)] * 5,
        (6, 1, 1),
        (7, 1, 0),
        (1, 1, 1),
    ]
