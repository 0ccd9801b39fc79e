"""Applies the account rules to addresses outside the exchange."""

from pyspark.sql import DataFrame

from ledgersift.operators.lineage import materialize
from ledgersift.rules.catalog import ACCOUNT_RULES
from ledgersift.rules.screening import screen
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds


def screen_addresses(
    chain_hops: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Screen each ``address`` as an account to detect on-chain relays and structuring.

    Each hop becomes a withdrawal for the sender and a deposit for the recipient. Hops are
    deduplicated, and self-transfers and hops with a null address are dropped.
    """
    hops = chain_hops.where("from_address != to_address").drop("asset").distinct()
    transactions = materialize(hops).selectExpr(
        "hop_id AS tx_id",
        "amount_usd",
        "ts",
        "stack(2, from_address, 'withdrawal', to_address, 'deposit') AS (user_id, direction)",
    )
    return screen(transactions, thresholds, ACCOUNT_RULES).withColumnRenamed(
        "user_id", "address"
    )
