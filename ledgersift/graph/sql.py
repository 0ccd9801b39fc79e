"""DuckDB SQL reference implementations of the graph analyses, used to test the Spark jobs."""

from ledgersift.rules.sql import (
    ADDRESS_FAN_IN,
    ADDRESS_PAYERS,
    ALL_FLAGS,
    PAYMENTS,
    POINTS,
    RISK_SCORES,
    build_alerts_sql,
)

_HOPS = "SELECT DISTINCT * FROM chain_hops WHERE from_address != to_address AND amount_usd > 0"

FUND_FLOW_EDGES = f"""
SELECT kind, payer, payee, count(*) AS n_moves, coalesce(sum(amount_usd), 0) AS total_usd,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT 'withdrawal' AS kind, tx_id, user_id AS payer, to_address AS payee, amount_usd, ts
      FROM ({PAYMENTS})
      UNION SELECT 'hop', hop_id, from_address, to_address, amount_usd, ts FROM chain_hops)
WHERE payer IS NOT NULL AND payee IS NOT NULL GROUP BY ALL
"""

USER_RINGS = f"""
WITH RECURSIVE payers AS MATERIALIZED (SELECT * FROM ({ADDRESS_PAYERS}) WHERE n_users >= 5),
neighbours AS MATERIALIZED (
    SELECT DISTINCT a.to_address, b.to_address AS other
    FROM payers a JOIN payers b USING (user_id)),
reach(to_address, anchor) AS (
    SELECT to_address, min(user_id) FROM payers GROUP BY to_address
    UNION SELECT other, anchor FROM reach JOIN neighbours USING (to_address))
SELECT DISTINCT user_id, ring_id,
       count(DISTINCT user_id) OVER (PARTITION BY ring_id) AS ring_users,
       count(DISTINCT to_address) OVER (PARTITION BY ring_id) AS ring_addresses
FROM payers JOIN (SELECT to_address, min(anchor) AS ring_id FROM reach GROUP BY to_address)
    USING (to_address)
"""

RING_CORES = f"""
WITH RECURSIVE peeled(step, user_id, to_address, size_before) AS (
    SELECT 0, user_id, to_address, -1::BIGINT FROM ({ADDRESS_PAYERS})
    UNION ALL
    SELECT step + 1, user_id, to_address, count(*) OVER () FROM peeled
    QUALIFY count(*) OVER () != size_before
        AND count(*) OVER (PARTITION BY user_id) >= 2
        AND count(*) OVER (PARTITION BY to_address) >= 5)
SELECT user_id, to_address, count(*) OVER (PARTITION BY step, user_id) AS user_degree,
       count(*) OVER (PARTITION BY step, to_address) AS address_degree
FROM peeled QUALIFY count(*) OVER (PARTITION BY step) = size_before
"""

RISK_PROPAGATION = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT user_id, to_address, coalesce(risk_score, 0) AS risk_score
    FROM ({ADDRESS_PAYERS}) LEFT JOIN ({RISK_SCORES}) USING (user_id) WHERE n_users >= 2),
spread(step, user_id, risk_score, network_score) AS (
    SELECT DISTINCT 0, user_id, risk_score, risk_score::DOUBLE FROM links
    UNION ALL
    SELECT step + 1, user_id, risk_score, risk_score / 2 + avg(exposure) / 2
    FROM (SELECT step, to_address, avg(network_score) AS exposure
          FROM spread JOIN links USING (user_id) WHERE step < 10 GROUP BY step, to_address)
    JOIN links USING (to_address) GROUP BY step, user_id, risk_score)
SELECT user_id, risk_score, network_score FROM spread WHERE step = 10
"""

LINKED_USER_PAIRS = f"""
WITH private AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM ({ADDRESS_PAYERS})
    WHERE n_users < 5)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       n_common / (a.size + b.size - n_common) AS overlap
FROM private a JOIN private b ON a.to_address = b.to_address AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING n_common >= 2
"""

WATCHLIST_DISTANCE = f"""
WITH RECURSIVE routes(address, hops, target) USING KEY (address) AS (
    SELECT DISTINCT address, 0, address FROM watched_addresses
    UNION ALL
    SELECT from_address, min(hops) + 1, min(target)
    FROM routes JOIN chain_hops ON to_address = address
    WHERE from_address NOT IN (SELECT address FROM recurring.routes) GROUP BY from_address)
SELECT user_id, min(hops) AS hops, first(target ORDER BY hops, target) AS nearest_address
FROM ({PAYMENTS}) JOIN routes ON to_address = address GROUP BY user_id
"""

TRACE_WATCHED_FUNDS = f"""
WITH RECURSIVE hops AS MATERIALIZED ({_HOPS} AND ts IS NOT NULL),
arrivals(address, arrived_at) AS (
    SELECT to_address, ts FROM hops JOIN watched_addresses ON from_address = address
    WHERE coalesce(listed_at <= ts, true) AND coalesce(ts < delisted_at, true)
    UNION
    SELECT to_address, ts FROM arrivals JOIN hops ON from_address = address AND ts >= arrived_at)
SELECT address, min(arrived_at) AS reached_at,
       EXISTS (SELECT 1 FROM accounts WHERE deposit_address = address) AS is_deposit_address
FROM arrivals GROUP BY address
"""

ROUND_TRIPS = f"""
WITH RECURSIVE relays AS MATERIALIZED (
    {_HOPS} AND from_address NOT IN (SELECT to_address FROM ({ADDRESS_FAN_IN}) WHERE n_users >= 5)),
trails(tx_id, user_id, address, arrived_at, n) AS (
    SELECT tx_id, user_id, to_address, ts, 0 FROM ({PAYMENTS})
    UNION
    SELECT tx_id, user_id, to_address, ts, n + 1 FROM trails JOIN relays
      ON from_address = address AND ts > arrived_at AND ts <= arrived_at + INTERVAL 24 HOURS)
SELECT tx_id, user_id, min(n) AS hops, min(arrived_at) AS returned_at
FROM trails JOIN accounts USING (user_id) WHERE n > 0 AND address = deposit_address GROUP BY ALL
"""

CIRCULAR_FLOWS = f"""
WITH RECURSIVE hops AS MATERIALIZED ({_HOPS}),
reach(origin, address) AS (
    SELECT from_address, to_address FROM hops
    UNION SELECT origin, to_address FROM reach JOIN hops ON from_address = address),
members AS MATERIALIZED (
    SELECT address, min(origin) AS group_id, count(*) AS group_size
    FROM (SELECT origin, address FROM reach INTERSECT SELECT address, origin FROM reach)
    GROUP BY address)
SELECT * FROM members JOIN (
    SELECT a.group_id, sum(amount_usd) AS internal_usd
    FROM hops JOIN members a ON from_address = a.address JOIN members b ON to_address = b.address
    WHERE a.group_id = b.group_id GROUP BY a.group_id) USING (group_id)
"""

RELAY_CHAINS = f"""
WITH RECURSIVE hops AS MATERIALIZED ({_HOPS} AND ts IS NOT NULL),
relays AS MATERIALIZED (
    SELECT i.to_address AS address, i.from_address AS source_address, o.to_address AS sink_address,
           i.ts AS started_at, o.ts AS ended_at, i.amount_usd AS in_usd, o.amount_usd AS out_usd
    FROM (SELECT * FROM hops QUALIFY count(*) OVER (PARTITION BY to_address) = 1) i
    JOIN (SELECT * FROM hops QUALIFY row_number() OVER (
              PARTITION BY from_address ORDER BY amount_usd DESC, ts DESC, to_address DESC) = 1) o
      ON i.to_address = o.from_address
    WHERE o.ts > i.ts AND o.ts <= i.ts + INTERVAL 24 HOURS
      AND o.amount_usd::DOUBLE / i.amount_usd::DOUBLE BETWEEN 0.8 AND 1.5),
runs(first_relay, last_relay, n_relays) AS (
    SELECT address, address, 1 FROM relays WHERE address NOT IN (SELECT sink_address FROM relays)
    UNION ALL
    SELECT first_relay, sink_address, n_relays + 1 FROM runs JOIN relays ON address = last_relay
    WHERE sink_address IN (SELECT address FROM relays))
SELECT first_relay, n_relays::BIGINT AS n_relays, a.source_address, z.sink_address, a.started_at,
       z.ended_at, a.in_usd, z.out_usd
FROM runs JOIN relays a ON a.address = first_relay JOIN relays z ON z.address = last_relay
WHERE n_relays >= 3 AND z.sink_address NOT IN (SELECT address FROM relays)
"""

SCATTER_GATHER_FLOWS = f"""
WITH hops AS MATERIALIZED (SELECT * FROM ({_HOPS}) WHERE ts IS NOT NULL),
legs AS (
    SELECT DISTINCT a.from_address AS source_address, b.to_address AS collector_address,
           a.to_address AS via, unnest([a, b]) AS hop, unnest([true, false]) AS is_first
    FROM hops a JOIN hops b ON b.from_address = a.to_address AND b.to_address != a.from_address
                           AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 24 HOURS
    WHERE a.to_address IN (SELECT to_address FROM hops GROUP BY to_address
                           HAVING count(DISTINCT from_address) < 5))
SELECT source_address, collector_address, count(DISTINCT via) AS n_between,
       sum(hop.amount_usd) FILTER (is_first) AS scattered_usd,
       sum(hop.amount_usd) FILTER (NOT is_first) AS gathered_usd,
       min(hop.ts) AS first_ts, max(hop.ts) AS last_ts
FROM legs GROUP BY source_address, collector_address HAVING n_between >= 2
"""

_PARTY_TRANSFERS = """
SELECT transfers.* REPLACE (coalesce(party_id, transfers.user_id) AS user_id)
FROM transfers LEFT JOIN members ON members.user_id = transfers.user_id"""

LINKED_ACCOUNT_SCREENING = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS peer
    FROM ({LINKED_USER_PAIRS})),
reach AS (SELECT user_id, user_id AS origin FROM links
          UNION SELECT peer, origin FROM reach JOIN links USING (user_id)),
members AS MATERIALIZED (SELECT user_id, min(origin) AS party_id FROM reach GROUP BY user_id),
singly AS MATERIALIZED (SELECT party_id, rule FROM ({ALL_FLAGS}) JOIN members USING (user_id))
SELECT party_id, rule, severity, detail, evidence, n_accounts,
       (sum({POINTS}) OVER (PARTITION BY party_id))::BIGINT AS party_score,
       NOT EXISTS (SELECT 1 FROM singly WHERE singly.party_id = joint.user_id
                   AND singly.rule = joint.rule) AS only_jointly
FROM ({build_alerts_sql(_PARTY_TRANSFERS)}) joint
JOIN (SELECT party_id, count(*) AS n_accounts FROM members GROUP BY party_id) ON party_id = user_id
"""
