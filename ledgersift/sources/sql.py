"""Reference DuckDB SQL for loading and exporting, which the tests compare with the Spark jobs."""

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 8)

ACCEPTED_LINES = rf"""
WITH records AS (
    SELECT line_id, file_name, received_at,
           unnest(regexp_extract(raw_line, '^{_RECORD_PATTERN}$',
                                 ['f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8']))
    FROM transfer_lines),
fields AS (
    SELECT line_id, file_name, received_at,
           nullif(replace(regexp_replace(COLUMNS('^f\d$'), '^"|"$', '', 'g'), '""', '"'), '')
    FROM records)
SELECT line_id, f1::BIGINT AS tx_id, f2 AS user_id, f3 AS user_name, f4 AS direction, f5 AS asset,
       IF(regexp_full_match(f6, '-?\d{{1,15}}(\.\d+)?'), f6, NULL)::DECIMAL(18, 2) AS amount_usd,
       f7 AS to_address,
       TRY_CAST(IF(
           regexp_full_match(f8, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
               AND f8 NOT LIKE '0000%',
           f8, NULL) AS TIMESTAMP) AS ts,
       file_name, received_at
FROM fields WHERE regexp_full_match(f1, '\d{{1,18}}')
"""

LOAD_TRANSACTIONS = f"SELECT * EXCLUDE (file_name, received_at) FROM ({ACCEPTED_LINES})"

LATEST_VERSIONS = f"""
SELECT *, count(*) OVER (PARTITION BY tx_id) AS n_versions FROM ({ACCEPTED_LINES})
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY received_at DESC, line_id DESC) = 1
"""

EXPORT_TRANSACTIONS_CSV = """
SELECT tx_id, nullif(user_id, '') AS user_id, nullif(user_name, '') AS user_name,
       nullif(direction, '') AS direction, nullif(asset, '') AS asset, amount_usd,
       nullif(to_address, '') AS to_address, ts
FROM transfers
"""
