"""DuckDB reference queries for the typologies, used to verify the Spark jobs in tests."""

from ledgersift.rules.sql import DAILY_WITHDRAWAL_COUNTS, PAYMENTS, TIMED_WITHDRAWALS

ROLLING_RAPID_FIRE = f"""
WITH sent AS ({TIMED_WITHDRAWALS}),
windows AS (
    SELECT a.user_id, a.ts, count(*) AS n
    FROM (SELECT DISTINCT user_id, ts FROM sent) a
    JOIN sent b ON a.user_id = b.user_id AND b.ts > a.ts - INTERVAL 24 HOURS AND b.ts <= a.ts
    GROUP BY ALL)
SELECT user_id, max(n) AS peak_withdrawals, first(ts ORDER BY n DESC, ts) AS peak_at,
       user_id NOT IN (SELECT user_id FROM ({DAILY_WITHDRAWAL_COUNTS}) WHERE n_withdrawals > 5)
           AS missed_by_daily_rule
FROM windows GROUP BY user_id HAVING max(n) > 5
"""

SPLIT_TRANSFERS = """
SELECT user_id, ts::DATE AS day, direction, count(*) AS n_pieces, sum(amount_usd) AS total_usd,
       max(amount_usd) AS largest_usd, count(*) FILTER (amount_usd >= 90000) AS n_in_band
FROM transfers
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND direction IN ('withdrawal', 'deposit')
  AND amount_usd > 0 AND amount_usd < 100000
GROUP BY user_id, day, direction HAVING total_usd >= 100000
"""

SHARED_ADDRESS_BURSTS = f"""
WITH paid AS (SELECT * FROM ({PAYMENTS}) WHERE ts IS NOT NULL),
windows AS (
    SELECT a.to_address, a.user_id, a.ts, count(DISTINCT b.user_id) AS n
    FROM paid a JOIN paid b
      ON a.to_address = b.to_address AND b.ts > a.ts - INTERVAL 24 HOURS AND b.ts <= a.ts
    GROUP BY ALL)
SELECT to_address, max(n) AS peak_users, first(ts ORDER BY n DESC, ts) AS peak_at,
       count(DISTINCT user_id) AS n_users
FROM windows GROUP BY to_address HAVING max(n) >= 5
"""

FIFO_FUND_MATCHING = """
WITH totals AS (
    SELECT *, row_number() OVER ledger AS place,
           sum(IF(direction = 'deposit', amount_usd, 0)) OVER ledger AS came,
           sum(IF(direction = 'withdrawal', amount_usd, 0)) OVER ledger AS went
    FROM (SELECT DISTINCT * FROM transfers
          WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount_usd > 0
            AND direction IN ('deposit', 'withdrawal'))
    WINDOW ledger AS (PARTITION BY user_id ORDER BY ts, direction DESC, tx_id)),
used AS (
    SELECT *,
           went - greatest(0, max(went - came) OVER (PARTITION BY user_id ORDER BY place)) AS high
    FROM totals),
spans AS (SELECT *, lag(high, 1, 0) OVER (PARTITION BY user_id ORDER BY place) AS low FROM used)
SELECT d.tx_id AS deposit_tx_id, w.tx_id AS withdrawal_tx_id, d.user_id,
       (least(d.came, w.high) - greatest(d.came - d.amount_usd, w.low))::DECIMAL(18, 2)
           AS matched_usd,
       w.ts <= d.ts + INTERVAL 24 HOURS AS within_24h
FROM spans d JOIN spans w
  ON d.user_id = w.user_id AND d.came > w.low AND d.came - d.amount_usd < w.high
WHERE d.direction = 'deposit' AND w.high > w.low
"""

ASSET_SWITCHING = """
WITH tx AS (
    SELECT DISTINCT * FROM transfers
    WHERE user_id IS NOT NULL AND asset IS NOT NULL AND ts IS NOT NULL AND amount_usd > 0),
assigned AS (
    SELECT d.tx_id AS deposit_tx_id, w.asset AS withdrawal_asset, d.user_id,
           d.asset AS deposit_asset, d.amount_usd AS deposit_usd, w.amount_usd
    FROM tx w JOIN tx d
      ON w.user_id = d.user_id AND d.ts < w.ts AND d.ts >= w.ts - INTERVAL 24 HOURS
    WHERE w.direction = 'withdrawal' AND d.direction = 'deposit' AND d.amount_usd >= 50000
    QUALIFY row_number() OVER (PARTITION BY w.tx_id ORDER BY d.ts DESC, d.tx_id DESC) = 1)
SELECT * EXCLUDE (amount_usd), count(*) AS n_withdrawals, sum(amount_usd) AS sent_usd
FROM assigned WHERE withdrawal_asset != deposit_asset GROUP BY ALL
"""

TRANSFER_OUTLIERS = """
WITH centred AS (
    SELECT *, median(amount_usd::DECIMAL(24, 4)) OVER (PARTITION BY user_id) AS middle
    FROM (SELECT DISTINCT * FROM transfers WHERE user_id IS NOT NULL AND amount_usd > 0)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10),
measured AS (
    SELECT *, median(abs(amount_usd - middle)) OVER (PARTITION BY user_id) AS spread FROM centred)
SELECT tx_id, user_id, amount_usd, middle::DOUBLE AS median_usd, spread::DOUBLE AS spread_usd,
       (amount_usd - middle)::DOUBLE / spread::DOUBLE AS outlier_score
FROM measured WHERE spread > 0 AND amount_usd - middle > 10 * spread
"""

DORMANT_REACTIVATIONS = """
WITH days AS (
    SELECT user_id, ts::DATE AS day, count(*) AS n_transfers, sum(amount_usd) AS moved_usd
    FROM transfers WHERE direction IN ('withdrawal', 'deposit') AND amount_usd > 0 GROUP BY ALL)
SELECT d.user_id, d.day, d.n_transfers, d.moved_usd, (d.day - max(e.day) - 1)::INT AS silent_days,
       max(e.moved_usd) AS earlier_peak_usd
FROM days d JOIN days e ON d.user_id = e.user_id AND e.day < d.day WHERE d.moved_usd >= 50000
GROUP BY d.user_id, d.day, d.n_transfers, d.moved_usd HAVING silent_days >= 10
"""
