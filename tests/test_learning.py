"""Tests for the ML jobs: held-out accuracy, model persistence and degenerate input."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgersift.learning import queries, rulebook, triage
from ledgersift.learning.anomalies import AnomalyModel
from ledgersift.learning.behaviour import (
    FEATURES,
    SIZE_FEATURES,
    build_behaviour_features,
    build_size_features,
)
from ledgersift.learning.rulebook import attach_rulebook_context
from ledgersift.learning.segments import PeerGroups
from ledgersift.learning.storage import load_json
from ledgersift.operators.lineage import materialize
from ledgersift.reports.sql import USER_ACTIVITY_PROFILE
from ledgersift.rules.catalog import RULE_CODES
from ledgersift.rules.queries import all_flags
from ledgersift.rules.screening import ALERT_COLUMNS, ALERT_SCHEMA
from ledgersift.rules.sql import ALL_FLAGS, RISK_SCORES
from ledgersift.sources.tables import read_external_alerts, read_transfers
from ledgersift.tuning.sql import VERDICTS
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    at,
    row_multiset,
    deposit,
    make_df,
    kept_sizes,
    ledger,
    run_duckdb_query,
    shuffled_bytes,
)

ALL_USER_SCORES_SQL = f"""
SELECT DISTINCT user_id, coalesce(risk_score, 0) AS risk_score
FROM transfers LEFT JOIN ({RISK_SCORES}) USING (user_id) WHERE user_id IS NOT NULL
"""


def compute_roc_auc(labelled_scores):
    labels, scores = map(np.array, zip(*labelled_scores))
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def compute_best_kmeans_cost(points):
    """Return the lowest cost of standard k-means over multiple random initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), 3, replace=False)
        for _ in range(40):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_anomaly_scores_predict_unseen_labels(spark, larger_dir, tmp_path):
    scores_df = queries.user_anomaly_scores(spark, larger_dir, str(tmp_path))
    score_by_user = dict(scores_df.select("user_id", "anomaly_score").collect())
    labels = [
        tuple(row.values())
        for row in run_duckdb_query(larger_dir, VERDICTS).to_pylist()
    ]
    auc = compute_roc_auc(
        (label, score_by_user[user]) for user, label in labels if user in score_by_user
    )
    report = load_json(spark, f"{tmp_path}/report")
    assert 0.65 < auc == pytest.approx(report["quality"]["anomaly_score"]["auc"])

    saved_model = AnomalyModel.load(spark, f"{tmp_path}/model")
    features_df = build_behaviour_features(
        read_transfers(spark, larger_dir).repartition(3)
    )
    assert AnomalyModel.fit(features_df) == saved_model
    assert (
        dict(
            saved_model.score(features_df).select("user_id", "anomaly_score").collect()
        )
        == score_by_user
    )


def test_every_edge_case_user_gets_finite_anomaly_score(spark, odd_dir):
    scores_df = queries.user_anomaly_scores(spark, odd_dir)
    assert_matches_sql(
        scores_df.select("user_id", "risk_score"), odd_dir, ALL_USER_SCORES_SQL
    )
    for row in scores_df.collect():
        assert math.isfinite(row.anomaly_score) and row.main_factor in FEATURES


def test_peer_groups_are_close_to_best_kmeans_solution(spark, data_dir, tmp_path):
    profiles = run_duckdb_query(
        data_dir, f"{USER_ACTIVITY_PROFILE} ORDER BY user_id"
    ).to_pandas()
    log_sizes = np.log1p(
        profiles[list(SIZE_FEATURES)].astype(float).fillna(0).clip(lower=0)
    )
    points = ((log_sizes - log_sizes.mean()) / log_sizes.std(ddof=0)).to_numpy()
    segments_df = queries.behaviour_segments(spark, data_dir, str(tmp_path))
    users, groups, distances = zip(*segments_df.orderBy("user_id").collect())
    assert list(users) == list(profiles.user_id)

    centroids = [points[np.equal(groups, group)].mean(axis=0) for group in range(3)]
    outflows = [
        centroid[list(SIZE_FEATURES).index("outflow_usd")] for centroid in centroids
    ]
    sq_distances = squared_distances(points, centroids)
    assigned_sq_distances = sq_distances[np.arange(len(points)), groups]
    assert outflows == sorted(outflows)
    assert distances == pytest.approx(np.sqrt(assigned_sq_distances), abs=1e-6)
    assert np.mean(assigned_sq_distances == sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 1.1 * compute_best_kmeans_cost(points)

    features_df = build_size_features(read_transfers(spark, data_dir).repartition(3))
    assert PeerGroups.fit(features_df) == PeerGroups.load(spark, f"{tmp_path}/model")


def test_two_distinct_points_form_two_peer_groups(spark):
    rows = [deposit("A", 5, None), deposit("B", 5, None), deposit("C", None, None)]
    features_df = build_size_features(ledger(spark, rows))
    a, b, c = (
        PeerGroups.fit(features_df).assign(features_df).orderBy("user_id").collect()
    )
    assert a.peer_group == b.peer_group == 1 - c.peer_group


def test_triage_outperforms_additive_score_on_holdout(spark, larger_dir, tmp_path):
    users = queries.alert_triage_model(spark, larger_dir, str(tmp_path)).collect()
    held_out = [user for user in users if user.cohort == "test"]
    base_rate = np.mean([user.label for user in users if user.cohort == "train"])
    auc = compute_roc_auc((user.label, user.probability) for user in held_out)
    assert auc > max(
        0.65, compute_roc_auc((user.label, user.risk_score) for user in held_out)
    )
    squared_errors = [
        ((u.probability - u.label) ** 2, (base_rate - u.label) ** 2) for u in held_out
    ]
    model_brier, baseline_brier = np.mean(squared_errors, axis=0)
    assert model_brier < baseline_brier

    report = load_json(spark, f"{tmp_path}/report")
    assert report["quality"]["probability"]["auc"] == pytest.approx(auc)
    assert list(report["influence"]) == triage.INPUT_COLUMNS


def test_every_edge_case_user_gets_valid_probability(spark, odd_dir):
    scored_df = queries.alert_triage_model(spark, odd_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        scored_df.select("user_id", "risk_score"), odd_dir, ALL_USER_SCORES_SQL
    )


def test_later_reviews_do_not_leak_into_training_labels(spark):
    split_ts = at(days=84)
    reviews = [
        (1, "A", at(0), False),
        (2, "A", split_ts, True),
        (3, "B", split_ts, True),
        (4, "C", None, True),
    ]
    examples_df = triage.build_examples(
        ledger(spark, [deposit(user, 1, at(0)) for user in "ABC"]),
        make_df(spark, [], ALERT_SCHEMA),
        make_df(spark, reviews, "case_reviews"),
    )
    assert set(row_multiset(examples_df, "user_id", "cohort", "label")) == {
        ("A", "train", False),
        ("B", "test", True),
        ("C", "unreviewed", None),
    }


def test_rule_weights_minimize_regularized_log_loss(spark, data_dir):
    examples = run_duckdb_query(
        data_dir,
        f"""SELECT confirmed, list(rule) AS rules FROM ({VERDICTS})
            LEFT JOIN ({ALL_FLAGS}) USING (user_id) GROUP BY user_id, confirmed""",
    ).to_pydict()
    design_matrix = np.array(
        [[*(code in rules for code in RULE_CODES), 1] for rules in examples["rules"]]
    )
    rows_by_term = {
        row.term: row for row in queries.learned_rule_weights(spark, data_dir).collect()
    }
    ordered_rows = [rows_by_term[term] for term in (*RULE_CODES, "INTERCEPT")]
    weights = np.log([row.odds_factor for row in ordered_rows])
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - examples["confirmed"]
    assert design_matrix.T @ residuals + [*weights[:-1], 0] == pytest.approx(
        0, abs=1e-6
    )
    assert [row.n_examples for row in ordered_rows] == design_matrix.sum(
        axis=0
    ).tolist()


def test_retrieves_passage_at_end_of_long_rulebook(spark):
    # These rulebooks are synthetic.
    texts = [
        "Keep records. " * 5000 + "Report structured deposits.",
        "Verify devices.",
        "",
        None,
    ]
    alerts = [("A", "STRUCTURING", "HIGH", "3 deposits"), ("B", "XYZZY", None, None)]
    context_df = attach_rulebook_context(
        make_df(spark, alerts, ALERT_SCHEMA),
        make_df(spark, enumerate(texts), "documents"),
    )
    assert row_multiset(context_df, "user_id", "passage_no", "passage") == Counter(
        [("A", 100, "Report structured deposits."), ("B", None, None)]
    )


def test_alerts_of_same_rule_match_passages_by_their_own_text(spark):
    # These rulebooks and alerts are synthetic.
    texts = [
        "Check each shared device.",
        "Escalate sanctions evasion.",
        "KYC for a PEP on a VPN.",
    ]
    alerts = [("A", "OTHER", "LOW", f"device D{n} shared") for n in range(9)]
    alerts += [
        ("B", "OTHER", "LOW", "sanctions evasion"),
        ("C", "KYC", "LOW", "PEP via VPN"),
    ]
    context_df = attach_rulebook_context(
        make_df(spark, alerts, ALERT_SCHEMA),
        make_df(spark, enumerate(texts), "documents"),
    )
    assert row_multiset(context_df, "user_id", "doc_id") == {
        ("A", 0): 9,
        ("B", 1): 1,
        ("C", 2): 1,
    }


@pytest.mark.parametrize("stock_share", [0, 0.5, 2])
def test_passage_ranking_matches_brute_force_bm25(spark, monkeypatch, stock_share):
    monkeypatch.setattr(rulebook, "STOCK_SHARE", stock_share)
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def random_text(n_words):
        return " ".join(rng.choices(letters, [0.8**n for n in range(26)], k=n_words))

    passages = [random_text(rng.randint(3, 30)) for _ in range(150)]
    search_queries = {random_text(6) for _ in range(60)}
    mean_length = sum(map(len, passages)) / len(passages)

    def bm25_score(term, passage):
        doc_freq = sum(term in other for other in passages)
        idf = math.log(1 + (len(passages) - doc_freq + 0.5) / (doc_freq + 0.5))
        term_freq = passage.count(term)
        return (
            idf
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(passage) / mean_length))
        )

    alerts_df = make_df(
        spark, [("U", "", "", query) for query in search_queries], ALERT_SCHEMA
    )
    rows = attach_rulebook_context(
        alerts_df, make_df(spark, enumerate(passages), "documents")
    ).collect()
    for query in search_queries:
        scores = [
            sum(bm25_score(term, passage) for term in set(query.split()))
            for passage in passages
        ]
        hits = sorted(
            (row for row in rows if row.detail == query), key=lambda row: row.place
        )
        top_scores = pytest.approx(sorted(scores, reverse=True)[:3], abs=1e-5)
        assert [row.relevance for row in hits] == top_scores
        assert [scores[row.doc_id] for row in hits] == top_scores


@pytest.mark.parametrize("block_terms", [150, 500_000])
def test_search_does_not_materialize_query_passage_cross_join(
    spark, monkeypatch, block_terms
):
    # These rulebooks and alerts are synthetic. All names share a prefix.
    monkeypatch.setattr(rulebook, "BLOCK_TERMS", block_terms, raising=False)
    names = [f"name{a}{b}" for a in "abcdefghij" for b in "abcdefghij"]
    alerts_df = make_df(spark, [(name, "", "", name) for name in names], ALERT_SCHEMA)
    with kept_sizes() as checkpoint_sizes:
        context_df = attach_rulebook_context(
            alerts_df, make_df(spark, enumerate(names * 4), "documents")
        )
    assert row_multiset(context_df, "user_id", "place", "doc_id") == {
        (name, copy + 1, 100 * copy + n): 1
        for n, name in enumerate(names)
        for copy in range(3)
    }
    assert max(checkpoint_sizes) < 2_000


def test_long_rulebooks_are_searched_without_shuffling_their_terms(spark):
    # These rulebooks and this alert are synthetic. The query contains every word.
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(50)]
    texts = [" ".join(rng.choices(words, k=10_000)) for _ in range(10)]
    alerts_df = make_df(spark, [("A", "", "", " ".join(words))], ALERT_SCHEMA)
    documents_df = materialize(make_df(spark, enumerate(texts), "documents"))
    with shuffled_bytes(spark) as shuffle_sizes:
        assert len(attach_rulebook_context(alerts_df, documents_df).collect()) == 3
    assert 0 < sum(shuffle_sizes) < sum(map(len, texts)) / 10


@pytest.mark.parametrize("listed_terms", [0, 1_000])
def test_unicode_terms_match_regardless_of_broadcast_threshold(
    spark, monkeypatch, listed_terms
):
    # These rulebooks and alerts are synthetic. Two rulebooks share an id.
    monkeypatch.setattr(rulebook, "BROADCAST_ROWS", listed_terms, raising=False)
    texts = [
        (0, "Geldwäsche"),
        (1, "𠮷野 pep"),
        (1, "𠮷野 pep"),
        (None, "pepper"),
        (3, "7 x9"),
    ]
    alerts = [(word, "", "", word) for word in ("WÄSCHE", "𠮷野", "pep", "peppy", "x")]
    context_df = attach_rulebook_context(
        make_df(spark, alerts, ALERT_SCHEMA), make_df(spark, texts, "documents")
    )
    assert row_multiset(context_df, "user_id", "place", "doc_id") == {
        ("WÄSCHE", 1, 0): 1,
        ("𠮷野", 1, 1): 2,
        ("pep", 1, 1): 2,
        ("peppy", 1, None): 1,
        ("x", None, None): 1,
    }


def test_rulebook_context_preserves_all_alerts(spark, data_dir):
    context_df = queries.alert_rulebook_context(spark, data_dir)
    alerts_df = all_flags(spark, data_dir).unionByName(
        read_external_alerts(spark, data_dir)
    )
    assert row_multiset(
        context_df.where("coalesce(place, 1) = 1"), *ALERT_COLUMNS
    ) == row_multiset(alerts_df)


@pytest.mark.parametrize(
    ("amounts", "bounds"),
    [
        ((10, 500, 9_000), {(">=", 500), ("<", 9_000)}),
        ((501, 502, 503), {(">=", 502), ("<", 503)}),
    ],
    ids=["round bounds", "exact bounds"],
)
def test_learns_candidate_rule_from_suspicious_amount_range(
    spark, tmp_path, amounts, bounds
):
    users = range(90)
    tables = {
        "transfers": [deposit(f"U{n}", amounts[n % 3], at(0), tx_id=n) for n in users],
        "case_reviews": [
            {"user_id": f"U{n}", "closed_at": at(days=n + 24), "suspicious": n % 3 == 1}
            for n in users
        ],
    }
    input_dir = odd_tables.write(tmp_path, tables)
    (rule,) = queries.candidate_rules(spark, input_dir, f"{input_dir}/out").collect()
    assert {(condition.op, condition.bound) for condition in rule.conditions} == bounds
    assert rule[2:] == (30, 20, 20, 10, 10)
    assert load_json(spark, f"{input_dir}/out/report")["recall"] == 1
