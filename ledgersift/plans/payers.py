"""Tracks the payers of each address, so that a new payer of a hot address writes only two rows."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import named_exprs
from ledgersift.operators.joins import broadcast_if_small, skew_join, union_all
from ledgersift.operators.lineage import IterationCheckpointer, keep_and_measure
from ledgersift.sources.stored import StoredTable

PAYER_KEYS = ["to_address", "user_id"]
PAYER_SCHEMA = "to_address string, user_id string"
FAN_IN_SCHEMA = "to_address string, n_users bigint"


class AddressPayerStore:
    """Stores the distinct payers of each address, with counts per address rather than per alert.

    The first payers are staged in a log bucketed by address. Once an address has ``min_users``
    payers, they and all later ones are written to ``alerted``, bucketed by user, and only then is
    the count stored. No batch scans all payers of a hot address.
    """

    def __init__(self, spark: SparkSession, path: str, min_users: int) -> None:
        self.alerted = StoredTable(
            spark, f"{path}/alerted", PAYER_SCHEMA, filed_by="user_id"
        )
        self._waiting = StoredTable(
            spark, f"{path}/waiting", PAYER_SCHEMA, filed_by="to_address"
        )
        self._fan_in = StoredTable(
            spark, f"{path}/fan_in", FAN_IN_SCHEMA, ["to_address"]
        )
        self._min_users = min_users
        self._keep_shared = IterationCheckpointer()
        self._keep_crowded = IterationCheckpointer()

    def add(self, version: int, payments: DataFrame) -> None:
        """Ingest a batch of payments. The latest version can be replayed after a failure."""
        pairs = payments.select(*PAYER_KEYS)
        is_shared = f"n_users >= {self._min_users}"
        shared_addresses = (
            self._fan_in.read(version, near=pairs).where(is_shared).select("to_address")
        )
        shared_addresses = broadcast_if_small(
            *keep_and_measure(shared_addresses, keep=self._keep_shared)
        )
        shared_pairs, other_pairs = (
            skew_join(pairs, shared_addresses, ["to_address"], how)
            for how in ("left_semi", "left_anti")
        )
        self._waiting.commit(
            version, _find_new_payers(other_pairs, self._waiting, version)
        )
        newly_alerted = [
            _find_new_payers(shared_pairs, self.alerted, version),
            self._just_shared(version),
        ]
        self.alerted.commit(version, union_all(newly_alerted))
        self._fan_in.accumulate(
            version,
            self.alerted.written(version),
            n_users=f"coalesce(sum(n_users) FILTER (WHERE {is_shared}), 0) + count(user_id)",
        )

    def shared(self) -> DataFrame:
        """Return each payer of a shared address, with the current ``n_users`` of that address."""
        counts = self._fan_in.read().where(f"n_users >= {self._min_users}")
        return skew_join(self.alerted.read(), counts, ["to_address"])

    def _just_shared(self, version: int) -> DataFrame:
        """Return the staged payers of each address that reached ``min_users`` in ``version``.

        Payers are first counted by address hash, which cheaply filters out most addresses.
        """
        new_payers = self._waiting.written(version)
        staged = union_all(
            [
                new_payers.selectExpr("*", "true AS is_new"),
                self._waiting.read(version, near=new_payers),
            ]
        ).select("*", *named_exprs(hash="xxhash64(to_address)"))

        def find_keys_at_threshold(payers: DataFrame, key: str) -> DataFrame:
            meets_threshold = f"count(*) >= {self._min_users} AND bool_or(is_new)"
            return (
                payers.groupBy(key)
                .agg(*named_exprs(is_due=meets_threshold))
                .where("is_due")
                .select(key)
            )

        hashes_and_count = keep_and_measure(
            find_keys_at_threshold(staged, "hash"), keep=self._keep_crowded
        )
        candidates = skew_join(
            staged, broadcast_if_small(*hashes_and_count), ["hash"], "left_semi"
        )
        return skew_join(
            candidates, find_keys_at_threshold(candidates, "to_address"), ["to_address"]
        ).select(*PAYER_KEYS)


def _find_new_payers(
    pairs: DataFrame, payer_log: StoredTable, version: int
) -> DataFrame:
    """Return the distinct ``pairs`` that were not in ``payer_log`` before ``version``."""
    combined = union_all(
        [pairs, payer_log.read(version, near=pairs).selectExpr("*", "true AS is_seen")]
    )
    distinct_pairs = combined.groupBy(*PAYER_KEYS).agg(
        *named_exprs(is_seen="bool_or(is_seen)")
    )
    return distinct_pairs.where("is_seen IS NULL").select(*PAYER_KEYS)
