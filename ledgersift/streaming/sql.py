"""DuckDB reference queries that the tests compare with each streaming job's final output."""

from ledgersift.rules.sql import (
    ADDRESS_PAYERS,
    ALL_FLAGS,
    DEPOSIT_FORWARDING,
    ROLLING_OUTFLOW,
    TIMED_WITHDRAWALS,
)
from ledgersift.sources.sql import LATEST_VERSIONS

STREAM_INGEST = f"""
SELECT tx_id, user_id, user_name, direction, asset, amount_usd, to_address, ts,
       line_id, file_name, received_at, n_versions
FROM ({LATEST_VERSIONS})
"""

STREAM_AMOUNT_RULES = f"""
SELECT * FROM ({ALL_FLAGS}) WHERE rule IN ('LARGE_TRANSACTION', 'STRUCTURING')
"""

STREAM_RAPID_FIRE = f"""
SELECT user_id, ts::DATE AS day, count(*) AS n_withdrawals, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({TIMED_WITHDRAWALS}) GROUP BY user_id, day HAVING n_withdrawals > 5
"""

STREAM_HIGH_VELOCITY = f"""
SELECT user_id, max(outflow_usd) AS peak_usd, first(ts ORDER BY outflow_usd DESC, ts) AS peak_at,
       min(ts) FILTER (outflow_usd >= 1000000) AS first_breach_at, sum(amount_usd) AS total_usd
FROM ({ROLLING_OUTFLOW}) GROUP BY user_id HAVING peak_usd >= 1000000
"""

STREAM_SHARED_ADDRESSES = f"SELECT * FROM ({ADDRESS_PAYERS}) WHERE n_users >= 5"

STREAM_PASS_THROUGH = f"""
SELECT DISTINCT * FROM ({DEPOSIT_FORWARDING}) WHERE ratio BETWEEN 0.8 AND 1.5
"""

STREAM_WITHDRAWAL_BURSTS = f"""
WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 60 MINUTES AS pause
    FROM ({TIMED_WITHDRAWALS})),
bursts AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY ts) AS burst FROM gaps)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_withdrawals,
       coalesce(sum(amount_usd), 0) AS total_usd
FROM bursts GROUP BY user_id, burst HAVING n_withdrawals > 5
"""

STREAM_WATCHLIST_HITS = """
SELECT tx_id, user_id, to_address, amount_usd, ts, entry_id, category
FROM transfers JOIN watched_addresses ON to_address = address
WHERE direction = 'withdrawal' AND ts IS NOT NULL
  AND coalesce(listed_at <= ts, true) AND coalesce(ts < delisted_at, true)
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY entry_id) = 1
"""
