"""Entity resolution: screens accounts that share private addresses as one customer, a *party*."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.graph.algorithms import propagate_min_labels
from ledgersift.graph.similarity import linked_user_pairs
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lanes import HotKeyStrategy, salted_join
from ledgersift.operators.lineage import materialize
from ledgersift.rules.screening import ALERT_COLUMNS, SCREENED_COLUMNS, screen
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds


def party_members(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each linked user's ``party_id`` (the party's smallest user id) and ``n_accounts``."""
    edges = linked_user_pairs(transactions, thresholds).selectExpr(
        "user_a AS src", "user_b AS dst"
    )
    members = propagate_min_labels(materialize(edges), symmetric=True).toDF(
        "user_id", "party_id"
    )
    return HotKeyStrategy().totals(members, ["party_id"], n_accounts="count(*)")


def party_alerts(
    transactions: DataFrame,
    members: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return party-level alerts, with the party id as ``user_id`` and the party's ``n_accounts``.

    A party counts as a single payer of an address. ``only_jointly`` is true if none of the party's
    accounts triggers that rule individually.
    """
    with_party = salted_join(
        transactions.select(*SCREENED_COLUMNS), members, "user_id", "left"
    )
    rekeyed = with_party.selectExpr(
        "* EXCEPT (user_id)", "coalesce(party_id, user_id) AS user_id"
    )
    joint_alerts = screen(materialize(rekeyed.select(*SCREENED_COLUMNS)), thresholds)
    account_hits = (
        skew_join(screen(transactions, thresholds), members, ["user_id"])
        .selectExpr("party_id AS user_id", "rule", "true AS fires_singly")
        .distinct()
    )
    alerts = skew_join(
        skew_join(joint_alerts, members, ["user_id"]),
        account_hits,
        ["user_id", "rule"],
        "left",
    )
    return alerts.select(
        *ALERT_COLUMNS, "n_accounts", *named_exprs(only_jointly="fires_singly IS NULL")
    )
