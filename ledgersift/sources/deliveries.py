"""Parse raw CSV lines delivered by upstream sources into typed transactions.

Spark's CSV reader tolerates misplaced quotes and parses numbers leniently. That is unacceptable for
a compliance feed, so each line is validated against a strict pattern and assigned a status:

* ``skipped``: a null or empty line, or a file's header;
* ``rejected``: not eight well-formed fields, or no valid id; ``reason`` says which;
* ``accepted``: anything else. An unparseable amount or timestamp becomes null and the row is kept.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from ledgersift.functions.expressions import named_exprs, quote_literal
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.sources.tables import TRANSACTION_COLUMNS, write_and_read_table

log = logging.getLogger(__name__)

HEADER = "tx_id,user_id,name,direction,asset,amount_usd,to_address,timestamp"
STATUSES = ("skipped", "rejected", "accepted")
LINEAGE_COLUMNS = ["line_id", "file_name", "received_at"]
LINEAGE_SCHEMA = "line_id bigint, file_name string, received_at timestamp_ntz"

# Matches one field and its comma, anchored at the end of the previous match. Possessive quantifiers
# keep matching linear in time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_TX_ID_PATTERN = r"\A[0-9]{1,18}\z"
# Digits after the third decimal place do not affect rounding to the nearest cent.
_AMOUNT_PATTERN = r"\A(-?[0-9]{1,15}(?:\z|\.[0-9]{1,3}))[0-9]*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


@dataclass(frozen=True)
class Delivery:
    """A loaded delivery. ``counts`` has the number of lines for each of the ``STATUSES``."""

    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into ``status``, ``reason`` and transaction columns. Supports streaming."""
    tokenized_df = lines_df.select(
        "*",
        *named_exprs(
            tokens=f"regexp_extract_all(concat(raw_line, ','), {quote_literal(_FIELD_PATTERN)}, 1)"
        ),
    )
    parsed_df = tokenized_df.select(
        "*",
        *named_exprs(
            **{
                name: _unquote_field_sql(index)
                for index, name in enumerate(TRANSACTION_COLUMNS)
            }
        ),
    )
    validated_df = parsed_df.select(
        "*",
        *named_exprs(
            is_blank=f"raw_line IS NULL OR raw_line IN ('', {quote_literal(HEADER)})",
            reason=f"""CASE
                WHEN array_join(tokens, ',') != raw_line THEN 'misplaced or unclosed quote'
                WHEN size(tokens) != {len(TRANSACTION_COLUMNS)}
                    THEN concat('expected {len(TRANSACTION_COLUMNS)} fields, found ', size(tokens))
                WHEN coalesce(tx_id, '') NOT RLIKE {quote_literal(_TX_ID_PATTERN)}
                    THEN 'tx_id is not 1 to 18 digits' END""",
        ),
    )
    typed_exprs = {name: name for name in TRANSACTION_COLUMNS} | {
        "tx_id": "try_cast(tx_id AS BIGINT)",
        "amount_usd": f"CAST({_regexp_extract_sql('amount_usd', _AMOUNT_PATTERN, 1)} AS DECIMAL(18, 2))",
        "ts": f"try_cast({_regexp_extract_sql('ts', _TIMESTAMP_PATTERN, 0)} AS TIMESTAMP_NTZ)",
    }
    return validated_df.select(
        *LINEAGE_COLUMNS,
        *named_exprs(
            **typed_exprs,
            status="""CASE WHEN is_blank THEN 'skipped'
                WHEN reason IS NOT NULL THEN 'rejected' ELSE 'accepted' END""",
            reason="IF(is_blank, NULL, reason)",
            raw_line="IF(reason IS NULL, NULL, raw_line)",
        ),
    )


def filter_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the accepted transactions with their lineage columns."""
    return validated_df.where("status = 'accepted'").select(
        *TRANSACTION_COLUMNS, *LINEAGE_COLUMNS
    )


def filter_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return validated_df.where("status = 'rejected'").select(
        *LINEAGE_COLUMNS, "raw_line", "reason"
    )


def get_latest_versions(accepted_df: DataFrame) -> DataFrame:
    """Deduplicate by ``tx_id``, keeping the latest ``received_at``, then highest ``line_id``."""
    return top_n_per_group(
        accepted_df, ["tx_id"], "received_at DESC, line_id DESC", 1
    ).drop("place")


def load_delivery(lines_df: DataFrame, path: str) -> Delivery:
    """Parse the lines once and write them to ``path``, partitioned by status.

    ``status=accepted`` is the typed table and ``status=rejected`` the quarantine.
    """
    observation = Observation()
    count_exprs = named_exprs(
        **{status: f"count_if(status = '{status}')" for status in STATUSES}
    )
    validated_df = write_and_read_table(
        validate_lines(lines_df).observe(observation, *count_exprs), path, "status"
    )
    log.info("Loaded a delivery into %s: %s", path, observation.get)
    return Delivery(
        filter_accepted_rows(validated_df),
        filter_rejected_lines(validated_df),
        observation.get,
    )


def _unquote_field_sql(index: int) -> str:
    token = f"get(tokens, {index})"
    unquoted = f"""replace(substring({token}, 2, length({token}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({token}, '"'), {unquoted}, {token}), '')"""


def _regexp_extract_sql(column: str, pattern: str, group: int) -> str:
    return f"nullif(regexp_extract({column}, {quote_literal(pattern)}, {group}), '')"
