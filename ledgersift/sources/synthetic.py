"""Generate a synthetic ledger for any table of users, for demos and load tests.

Every value is a hash of the seed, the user, the row's position and the field's name. The output is
therefore deterministic regardless of partitioning or task retries.
"""

import datetime
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import IS_WITHDRAWAL, named_exprs
from ledgersift.sources.tables import TRANSACTION_COLUMNS


@dataclass(frozen=True)
class CustomerProfile:
    """A customer segment. Ranges are inclusive, and ``dollars`` maps amount ranges to weights."""

    share: float
    n_rows: tuple[int, int]
    dollars: dict[tuple[int, int], float]
    pooled_share: float = 0.0


# Retail, active and high-risk customers. Only high-risk customers pay the shared address pool.
PROFILES = (
    CustomerProfile(0.82, (1, 7), {(20, 8_000): 1.0}),
    CustomerProfile(0.12, (8, 24), {(1_000, 250_000): 1.0}),
    CustomerProfile(
        0.06,
        (20, 44),
        {(90_000, 99_999): 0.3, (100_000, 4_000_000): 0.4, (500, 50_000): 0.3},
        pooled_share=0.5,
    ),
)
WITHDRAWAL_SHARE = 0.7
# Asset tickers, and the alphabet used for an address after its "T" prefix.
ASSETS = ("USDT", "USDC", "BTC", "ETH", "TRX")
ADDRESS_CHARACTERS = "ABCDEFGHJKLMNPQRSTUVWXYZ123456789"
ADDRESS_LENGTH = 33
# Use trees and minerals so that generated names are not mistaken for real customers.
GIVEN_NAMES = (
    "Alder",
    "Birch",
    "Cedar",
    "Elm",
    "Hazel",
    "Larch",
    "Maple",
    "Poplar",
    "Willow",
)
FAMILY_NAMES = (
    "Agate",
    "Basalt",
    "Flint",
    "Garnet",
    "Gneiss",
    "Jasper",
    "Quartz",
    "Slate",
)


def generate_users(spark: SparkSession, count: int = 120) -> DataFrame:
    """Generate ``count`` users with sequential ids: ``U0001``, ``U0002`` and so on."""
    return spark.range(1, count + 1).selectExpr("format_string('U%04d', id) AS user_id")


def generate_transactions(
    users_df: DataFrame,
    days: int = 14,
    start: datetime.date = datetime.date(2026, 6, 1),
    seed: int = 42,
    pool_size: int = 3,
) -> DataFrame:
    """Assign each user a profile and generate transactions spread over ``days`` from ``start``.

    Transaction ids are 18-digit hashes, so a collision becomes likely only beyond a billion rows.
    """
    keyed_df = users_df.select(
        "user_id", *named_exprs(user_key=f"xxhash64({seed}L, user_id)")
    )
    profile_weights = {
        str(index): profile.share for index, profile in enumerate(PROFILES)
    }
    profiled_df = keyed_df.select(
        "*",
        *named_exprs(
            profile=_weighted_choice_sql("user_key", "profile", profile_weights)
        ),
    )
    n_rows_sql = _profile_case_sql(
        _random_int_sql("user_key", "n_rows", *profile.n_rows) for profile in PROFILES
    )
    exploded_df = profiled_df.selectExpr(
        "*", f"explode(sequence(1, {n_rows_sql})) AS position"
    ).selectExpr("*", "xxhash64(user_key, position) AS row_key")

    direction_weights = {
        "'withdrawal'": WITHDRAWAL_SHARE,
        "'deposit'": 1 - WITHDRAWAL_SHARE,
    }
    pool_key_sql = (
        f"xxhash64({seed}L, {_random_int_sql('row_key', 'pool', 1, pool_size)})"
    )
    randomized_df = exploded_df.select(
        "*",
        *named_exprs(
            direction=_weighted_choice_sql("row_key", "direction", direction_weights),
            cents=_profile_case_sql(_random_cents_sql(profile) for profile in PROFILES),
            address_key=_profile_case_sql(
                _weighted_choice_sql(
                    "row_key",
                    "pooled",
                    {pool_key_sql: profile.pooled_share, "row_key": 1.0},
                )
                for profile in PROFILES
            ),
            second=_random_int_sql("row_key", "second", 0, days * 86_400 - 1),
        ),
    )
    name_exprs = _random_choice_sql(
        "user_key", "given", GIVEN_NAMES
    ), _random_choice_sql("user_key", "family", FAMILY_NAMES)
    return randomized_df.select(
        "user_id",
        "direction",
        *named_exprs(
            tx_id=_random_int_sql("row_key", "tx_id", 1, 10**18 - 1),
            user_name=f"concat_ws(' ', {', '.join(name_exprs)})",
            asset=_random_choice_sql("row_key", "asset", ASSETS),
            amount_usd="CAST(cents * 0.01 AS DECIMAL(18, 2))",
            to_address=f"IF({IS_WITHDRAWAL}, {_random_address_sql('address_key')}, NULL)",
            ts=f"TIMESTAMP_NTZ '{start}' + INTERVAL 1 SECOND * second",
        ),
    ).select(*TRANSACTION_COLUMNS)


def _random_int_sql(key_col: str, salt: str, low: int, high: int) -> str:
    return f"({low}L + pmod(xxhash64({key_col}, '{salt}'), {high - low + 1}L))"


def _random_choice_sql(key_col: str, salt: str, options: tuple[str, ...]) -> str:
    return f"array{options}[int({_random_int_sql(key_col, salt, 0, len(options) - 1)})]"


def _weighted_choice_sql(key_col: str, salt: str, weights: dict[str, float]) -> str:
    """Build a weighted choice among SQL expressions; the last gets the remaining probability."""
    *leading_options, last_option = weights
    uniform_sql = f"{_random_int_sql(key_col, salt, 0, 999_999)} / 1e6"
    cumulative_weight = 0.0
    cases = []
    for option in leading_options:
        cumulative_weight += weights[option]
        cases.append(f"WHEN {uniform_sql} < {cumulative_weight} THEN {option}")
    return f"CASE {' '.join(cases)} ELSE {last_option} END" if cases else last_option


def _profile_case_sql(exprs: Iterable[str]) -> str:
    cases = " ".join(f"WHEN {index} THEN {expr}" for index, expr in enumerate(exprs))
    return f"CASE profile {cases} END"


def _random_cents_sql(profile: CustomerProfile) -> str:
    range_weights = {
        _random_int_sql("row_key", "cents", 100 * low, 100 * high): weight
        for (low, high), weight in profile.dollars.items()
    }
    return _weighted_choice_sql("row_key", "range", range_weights)


def _random_address_sql(key_col: str) -> str:
    """Build an address by encoding three hashes in base 33 with the address alphabet."""
    base = len(ADDRESS_CHARACTERS)
    width = ADDRESS_LENGTH // 3
    hash_exprs = (
        _random_int_sql(key_col, f"address{index}", 0, base**width - 1)
        for index in range(3)
    )
    encoded_sql = " || ".join(
        f"lpad(conv({hash_expr}, 10, {base}), {width}, '0')" for hash_expr in hash_exprs
    )
    digits = (string.digits + string.ascii_uppercase)[:base]
    return f"concat('T', translate({encoded_sql}, '{digits}', '{ADDRESS_CHARACTERS}'))"
