"""Tests for the graph analyses, checked against reference SQL or brute-force results."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from ledgersift.graph import algorithms, queries, returns, sql
from ledgersift.graph.communities import modularity_communities
from ledgersift.graph.rings import ring_cores
from ledgersift.graph.similarity import similar_users
from ledgersift.rules.features import filter_payments
from ledgersift.sources.tables import read_transfers
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    at,
    row_multiset,
    make_df,
    job_name,
    kept_sizes,
    ledger,
    run_duckdb_query,
    withdrawal,
)

EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.fixture
def steps(monkeypatch):
    """Return a list that records one entry per iteration of a graph algorithm."""
    calls = []
    original_fn = algorithms.keep_and_measure
    monkeypatch.setattr(
        algorithms,
        "keep_and_measure",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    return calls


@pytest.fixture(scope="module")
def peel_dir(tmp_path_factory):
    """Write a synthetic 600-hop peel chain with an out-of-order timestamp at hop 500."""
    rows = [
        (f"P{n}", payee, Decimal(usd), at(n + 1 if n != 500 else 0))
        for n in range(600)
        for payee, usd in [(f"P{n + 1}", 9000 - n), (f"LEAF{n}", 1)]
    ]
    rows += [
        ("P100", "P110", Decimal(1), at(105)),
        ("P300", "P200", Decimal(1), at(301)),
    ]
    columns = ("from_address", "to_address", "amount_usd", "ts")
    tables = {
        "chain_hops": [dict(zip(columns, row), hop_id=n) for n, row in enumerate(rows)],
        "transfers": [
            withdrawal(f"U{n}", 1, at(n), f"P{n}", tx_id=n) for n in (1, 2, 250)
        ],
        "accounts": [
            {"user_id": user_id, "deposit_address": deposit_address}
            for user_id, deposit_address in [
                ("U1", "P480"),
                ("U2", "P520"),
                ("U250", "LEAF450"),
            ]
        ],
        "watched_addresses": [{"entry_id": n, "address": f"P{n}"} for n in (0, 600)],
    }
    return odd_tables.write(tmp_path_factory.mktemp("peel"), tables)


def collect_components(node_labels):
    components = defaultdict(set)
    for node, label in node_labels:
        components[label].add(node)
    return set(map(frozenset, components.values()))


def assert_finds_best_peers(transfers_df):
    payees = defaultdict(set)
    for user, address in (
        filter_payments(transfers_df).select("user_id", "to_address").collect()
    ):
        payees[user].add(address)
    payees = {
        user: addresses for user, addresses in payees.items() if len(addresses) >= 3
    }

    def jaccard(a, b):
        return len(payees[a] & payees[b]) / len(payees[a] | payees[b])

    max_similarity = {
        user: max(jaccard(user, peer) for peer in payees if peer != user)
        for user in payees
    }
    actual = similar_users(transfers_df).collect()
    assert len({row.user_id for row in actual}) == len(actual)
    for user, peer, similarity in actual:
        assert user != peer and 0.5 <= similarity == jaccard(user, peer)
    n_near_optimal = sum(
        row.similarity >= max_similarity[row.user_id] - 0.1 for row in actual
    )
    assert (
        n_near_optimal
        >= 0.95 * sum(similarity >= 0.5 for similarity in max_similarity.values())
        > 0
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.fund_flow_edges, sql.FUND_FLOW_EDGES),
        (queries.user_rings, sql.USER_RINGS),
        (queries.ring_cores, sql.RING_CORES),
        (queries.risk_propagation, sql.RISK_PROPAGATION),
        (queries.linked_user_pairs, sql.LINKED_USER_PAIRS),
        (queries.watchlist_distance, sql.WATCHLIST_DISTANCE),
        (queries.trace_watched_funds, sql.TRACE_WATCHED_FUNDS),
        (queries.round_trips, sql.ROUND_TRIPS),
        (queries.relay_chains, sql.RELAY_CHAINS),
        (queries.circular_flows, sql.CIRCULAR_FLOWS),
        (queries.linked_account_screening, sql.LINKED_ACCOUNT_SCREENING),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, sample_dir, job, statement):
    assert (
        assert_matches_sql(job(spark, data_dir), data_dir, statement)
        or data_dir == sample_dir
    )


def test_scatter_gather_matches_sql_on_realistic_data(spark, larger_dir):
    flows_df = queries.scatter_gather_flows(spark, larger_dir)
    assert assert_matches_sql(flows_df, larger_dir, sql.SCATTER_GATHER_FLOWS)


@pytest.mark.usefixtures("split_busy_keys")
def test_scatter_gather_handles_skewed_intermediaries_ties_and_nulls(spark, tmp_path):
    rng = random.Random(10)
    addresses = [None, "A", "B", "C", "D", "E"]
    hops = [
        {
            "hop_id": n,
            "from_address": rng.choice(addresses),
            "to_address": rng.choice([*addresses, "SINK"]),
            "amount_usd": Decimal(rng.randrange(20)),
            "ts": rng.choice([None, *[at(12 * rng.randrange(120))] * 9]),
        }
        for n in range(700)
    ]
    input_dir = odd_tables.write(tmp_path, {"chain_hops": hops + hops[:50]})
    flows_df = queries.scatter_gather_flows(spark, input_dir)
    assert assert_matches_sql(flows_df, input_dir, sql.SCATTER_GATHER_FLOWS) > 10


def test_node_inflows_and_outflows_reconcile(spark, odd_dir, tmp_path):
    edges = queries.fund_flow_edges(spark, odd_dir, str(tmp_path)).collect()
    nodes = spark.read.parquet(f"{tmp_path}/nodes").collect()
    assert sum(node.inflow_usd - node.outflow_usd for node in nodes) == 0
    withdrawn_usd = sum(edge.total_usd for edge in edges if edge.kind == "withdrawal")
    assert (
        sum(node.outflow_usd for node in nodes if node.node_type == "user")
        == withdrawn_usd
    )


def test_label_propagation_converges_in_few_iterations_on_long_chain(spark, steps):
    chain_df = make_df(
        spark, pairwise(random.Random(6).sample(range(2000), 2000)), EDGES_SCHEMA
    )
    labels = algorithms.propagate_min_labels(chain_df, symmetric=True).collect()
    assert Counter(label for _, label in labels) == {0: 2000}
    assert len(steps) < 25


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.watchlist_distance, sql.WATCHLIST_DISTANCE),
        (queries.trace_watched_funds, sql.TRACE_WATCHED_FUNDS),
        (queries.round_trips, sql.ROUND_TRIPS),
        (queries.relay_chains, sql.RELAY_CHAINS),
    ],
    ids=job_name,
)
def test_peel_chain_traversal_matches_sql_in_few_iterations(
    spark, peel_dir, steps, job, statement
):
    assert assert_matches_sql(job(spark, peel_dir), peel_dir, statement)
    assert len(steps) < 60


def test_round_trip_state_through_hubs_scales_linearly_with_users(spark):
    def measure_peak_state(n_users):
        users = range(n_users)
        hops = [
            (0, payer, payee, None, Decimal(1), at(6 * step, seconds=n))
            for n in users
            for step, (payer, payee) in enumerate(
                pairwise([f"OUT{n}", "HUB", f"VIA{n}", "OTHER HUB", f"HOME{n}"]), 1
            )
        ]
        transfers_df = ledger(
            spark, [withdrawal(f"U{n}", 1, at(0), f"OUT{n}") for n in users], 0
        )
        accounts_df = make_df(
            spark, [(f"U{n}", None, None, f"HOME{n}") for n in users], "accounts"
        )
        with kept_sizes() as checkpoint_sizes:
            trips = row_multiset(
                returns.round_trips(
                    transfers_df, make_df(spark, hops, "chain_hops"), accounts_df
                )
            )
        assert trips == Counter((n, f"U{n}", 4, at(24, seconds=n)) for n in users)
        return max(checkpoint_sizes)

    assert measure_peak_state(20_000) <= 2.1 * measure_peak_state(10_000)


@pytest.mark.parametrize("hub_goals", [0, 3])
def test_round_trips_are_independent_of_hub_threshold(
    spark, tmp_path, monkeypatch, hub_goals
):
    monkeypatch.setattr(returns, "HUB_GOALS", hub_goals)
    rng = random.Random(9)

    def random_address():
        return f"P{int(rng.expovariate(0.08))}"

    def random_timestamp():
        return at(3 * rng.randrange(32))

    hop_defaults = {"amount_usd": Decimal(1), "hop_id": 0}
    tables = {
        "chain_hops": [
            hop_defaults
            | {
                "from_address": random_address(),
                "to_address": random_address(),
                "ts": random_timestamp(),
            }
            for _ in range(220)
        ],
        "transfers": [
            withdrawal(f"U{n % 4}", 1, random_timestamp(), random_address(), tx_id=n)
            for n in range(150)
        ],
        "accounts": [
            {"user_id": f"U{n}", "deposit_address": f"P{7 * n}"} for n in range(4)
        ],
    }
    input_dir = odd_tables.write(tmp_path, tables)
    assert (
        assert_matches_sql(
            queries.round_trips(spark, input_dir), input_dir, sql.ROUND_TRIPS
        )
        > 20
    )


def test_ring_cores_prunes_long_chain_without_rewriting_core(spark):
    payments = [(f"CORE{n}", address) for n in range(5_000) for address in ("X", "Y")]
    payments += [
        (f"U{n}-{k}", f"A{n + offset}")
        for n in range(199)
        for k in range(3)
        for offset in (0, 1)
    ]
    transfers_df = ledger(
        spark, [withdrawal(user, 1, None, address) for user, address in payments]
    )
    with kept_sizes() as checkpoint_sizes:
        core = row_multiset(ring_cores(transfers_df))
    assert core == Counter(
        (user, address, 2, 5_000) for user, address in payments[:10_000]
    )
    assert sum(size >= 10_000 for size in checkpoint_sizes) == 3


def test_cycles_linked_in_one_direction_are_separate_components(spark):
    nodes = random.Random(7).sample(range(66), 66)
    cycles = [nodes[:60], nodes[60:62], nodes[62:65]]
    edges = [edge for cycle in cycles for edge in pairwise([*cycle, cycle[0]])]
    edges += pairwise([nodes[60], nodes[65], nodes[0], nodes[62]])
    components = collect_components(
        algorithms.strongly_connected_components(
            make_df(spark, edges, EDGES_SCHEMA)
        ).collect()
    )
    assert {component for component in components if len(component) > 1} == set(
        map(frozenset, cycles)
    )


def test_address_rank_matches_exact_pagerank(spark, data_dir):
    hops = run_duckdb_query(
        data_dir,
        "SELECT DISTINCT * FROM chain_hops WHERE from_address != to_address AND amount_usd > 0",
    ).to_pylist()
    addresses = sorted(
        {hop[column] for hop in hops for column in ("from_address", "to_address")}
    )
    n_nodes = len(addresses)
    index_of = addresses.index
    weights = np.zeros((n_nodes, n_nodes))
    for hop in hops:
        weights[index_of(hop["to_address"]), index_of(hop["from_address"])] += float(
            hop["amount_usd"]
        )
    weights[:, weights.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * weights / weights.sum(axis=0), np.full(n_nodes, 0.15)
    )
    ranks = dict(queries.address_rank(spark, data_dir).collect())
    assert ranks == pytest.approx(dict(zip(addresses, expected)), rel=0.01)


def test_communities_recover_cliques_that_share_a_hub(spark):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(99, clique[0]) for clique in cliques]
    communities_df = modularity_communities(
        make_df(spark, edges, EDGES_SCHEMA).selectExpr("*", "1L AS weight")
    )
    node_labels = (
        communities_df.where("node != 99").select("node", "community").collect()
    )
    assert collect_components(node_labels) == set(map(frozenset, cliques))


def test_communities_preserve_rings_among_many_unrelated_edges(spark):
    rings = [range(-20, -4), range(-40, -24)]
    edges = [
        (user, address) for ring in rings for user in ring[:12] for address in ring[12:]
    ]
    unrelated_df = spark.range(100_000).selectExpr("2 * id", "2 * id + 1")
    weighted_df = (
        make_df(spark, edges, EDGES_SCHEMA)
        .union(unrelated_df)
        .selectExpr("*", "1L AS weight")
    )
    node_labels = modularity_communities(weighted_df).where("node < 0").collect()
    assert collect_components(node_labels) == set(map(frozenset, rings))


def test_communities_cover_all_nodes_with_high_modularity(spark, sample_dir):
    rows = queries.flow_communities(spark, sample_dir).collect()
    community = {(row.node_type, row.node_id): row.community_id for row in rows}
    payer_types = {"withdrawal": "user", "hop": "address"}
    edges = [
        ((payer_types[edge["kind"]], edge["payer"]), ("address", edge["payee"]))
        for edge in run_duckdb_query(sample_dir, sql.FUND_FLOW_EDGES).to_pylist()
        if edge["payer"] != edge["payee"]
    ]
    assert len(rows) == len(community) and set(community) == {
        node for edge in edges for node in edge
    }
    sizes = Counter(community.values())
    assert all(
        r.community_users + r.community_addresses == sizes[r.community_id] for r in rows
    )
    internal_fraction = np.mean(
        [community[payer] == community[payee] for payer, payee in edges]
    )
    volumes = Counter(community[node] for edge in edges for node in edge)
    assert (
        internal_fraction
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.7
    )


def test_similar_users_on_realistic_data(spark, larger_dir):
    assert_finds_best_peers(read_transfers(spark, larger_dir))


def test_similar_users_sharing_only_high_traffic_addresses(spark):
    rng = random.Random(8)
    services = ["", None, *(f"S{n}" for n in range(22))]
    payees = {f"U{n}": rng.choices(services, k=rng.randint(2, 9)) for n in range(400)}
    payees |= {f"CLONE{n}": ["S1", "S2", "S3"] for n in range(200)} | {None: services}
    rows = [
        withdrawal(user, None, None, address)
        for user, addresses in payees.items()
        for address in addresses
    ]
    assert_finds_best_peers(ledger(spark, rows))


@pytest.mark.parametrize("n_payers", [2, 8, 9, 300])
def test_similar_pair_is_found_regardless_of_address_degree(spark, n_payers):
    payments = [
        (user, address) for user in "AB" for address in ("X", "Y", "Z", f"OWN {user}")
    ]
    payments += [
        (f"{address}{n}", address) for address in "XYZ" for n in range(n_payers - 2)
    ]
    peers_df = similar_users(
        ledger(
            spark, [withdrawal(user, 1, None, address) for user, address in payments]
        )
    )
    assert row_multiset(peers_df) == {("A", "B", 0.6): 1, ("B", "A", 0.6): 1}
