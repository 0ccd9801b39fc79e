"""DuckDB reference queries that the tests compare with the output of the batch jobs."""

from ledgersift.reports.sql import ALERT_TRANSACTIONS
from ledgersift.rules.sql import (
    ALL_FLAGS,
    POINTS,
    build_alerts_sql,
    build_scoped_alerts_sql,
)
from ledgersift.sources.sql import EXPORT_TRANSACTIONS_CSV, LATEST_VERSIONS

WRITE_RESULTS = f"SELECT * REPLACE (nullif(user_id, '') AS user_id) FROM ({ALL_FLAGS})"

SCREEN_CSV_DELIVERY = build_alerts_sql(LATEST_VERSIONS)

_DATED_TRANSFERS = "SELECT *, date_trunc('week', ts)::DATE AS scope FROM transfers WHERE ts IS NOT NULL"
_LAST_WEEK = "(SELECT date_trunc('week', max(ts))::DATE FROM transfers)"

WEEKLY_SCREENING = f"SELECT * RENAME (scope AS week_start) FROM ({build_scoped_alerts_sql(_DATED_TRANSFERS)})"

WEEKLY_SCORE_CHANGES = f"""
WITH scores AS MATERIALIZED (
    SELECT user_id, week_start, sum({POINTS})::BIGINT AS score
    FROM ({WEEKLY_SCREENING}) GROUP BY ALL)
SELECT user_id, week_start, coalesce(score, 0) AS risk_score, coalesce(before, 0) AS previous_score,
       CASE WHEN before IS NULL THEN 'new' WHEN score IS NULL THEN 'cleared'
            WHEN score > before THEN 'up' ELSE 'down' END AS movement
FROM scores
FULL JOIN (SELECT user_id, week_start + 7 AS week_start, score AS before FROM scores)
    USING (user_id, week_start)
WHERE score IS DISTINCT FROM before AND week_start <= {_LAST_WEEK}
"""

ALERT_REGISTER = f"""
WITH weeks AS (
    SELECT user_id, rule, week_start, count(*) AS n,
           week_start - 7 * (rank() OVER (PARTITION BY user_id, rule ORDER BY week_start))::INT
               AS streak_id
    FROM ({WEEKLY_SCREENING}) GROUP BY user_id, rule, week_start)
SELECT user_id, rule, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) AS n_weeks, sum(n)::BIGINT AS n_alerts, max(streak) AS longest_streak,
       IF(max(week_start) = {_LAST_WEEK}, 'open', 'closed') AS status
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, rule, streak_id) AS streak FROM weeks)
GROUP BY user_id, rule
"""

INCREMENTAL_SCREENING = f"""
SELECT *, (sum({POINTS}) OVER (PARTITION BY user_id))::BIGINT AS risk_score FROM ({ALL_FLAGS})
"""

APPEND_DELIVERY = f"""
SELECT tx_id, line_id,
       CASE WHEN NOT is_booked THEN 'added' WHEN names = '' THEN 'same' ELSE 'conflict' END
           AS status,
       IF(is_booked, nullif(names, ''), NULL) AS differing
FROM (
    SELECT d.tx_id, d.line_id, b.tx_id IS NOT NULL AS is_booked, concat_ws(',',
               IF(d.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL),
               IF(d.direction IS DISTINCT FROM b.direction, 'direction', NULL),
               IF(d.asset IS DISTINCT FROM b.asset, 'asset', NULL),
               IF(d.amount_usd IS DISTINCT FROM b.amount_usd, 'amount_usd', NULL),
               IF(d.to_address IS DISTINCT FROM b.to_address, 'to_address', NULL),
               IF(d.ts IS DISTINCT FROM b.ts, 'ts', NULL)) AS names
    FROM ({LATEST_VERSIONS}) d
    LEFT JOIN (SELECT DISTINCT * FROM ({EXPORT_TRANSACTIONS_CSV})) b ON d.tx_id = b.tx_id)
"""

APPLY_CORRECTIONS = """
WITH winners AS (
    SELECT * FROM transfer_fixes WHERE fix_kind IN ('amend', 'cancel')
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY fixed_at DESC, fix_id DESC) = 1)
SELECT DISTINCT tx_id, user_id, user_name, direction, asset, amount_usd, to_address, ts,
       NULL::BIGINT AS fix_id
FROM transfers ANTI JOIN winners USING (tx_id)
UNION ALL
SELECT tx_id, user_id, user_name, direction, asset, amount_usd, to_address, ts, fix_id
FROM winners WHERE fix_kind = 'amend'
"""


def _alert_texts_sql(ledger_sql: str) -> str:
    return f"""SELECT user_id, rule, list_sort(list([detail, evidence])) AS texts
               FROM ({build_alerts_sql(ledger_sql)}) GROUP BY user_id, rule"""


RESCREEN_CORRECTIONS = f"""
SELECT user_id, rule,
       CASE WHEN b.texts IS NULL THEN 'raised' WHEN a.texts IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS outcome,
       coalesce(len(b.texts), 0) AS n_before, coalesce(len(a.texts), 0) AS n_after
FROM ({_alert_texts_sql("SELECT DISTINCT * FROM transfers")}) b
FULL JOIN ({_alert_texts_sql(APPLY_CORRECTIONS)}) a USING (user_id, rule)
WHERE a.texts IS DISTINCT FROM b.texts
"""

LEDGER_RETENTION = f"""
SELECT tx_id, user_id, booked_at,
       CASE WHEN booked_at >= TIMESTAMP '2026-03-30' THEN 'recent'
            WHEN tx_id IN (SELECT tx_id FROM ({ALERT_TRANSACTIONS})) THEN 'evidence'
            WHEN user_id IN (SELECT user_id FROM case_reviews WHERE coalesce(suspicious, true))
            THEN 'case' ELSE 'archived' END AS status, n_rows
FROM (SELECT tx_id, user_id, booked_at, count(*) AS n_rows FROM transfers GROUP BY ALL)
"""
