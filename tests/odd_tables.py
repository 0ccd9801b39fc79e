"""Small edge-case versions of all tables. All names, addresses and malformed lines are synthetic.

The data is skewed: one account has a third of the transfers, one address a third of the withdrawals.
Timestamps lie on a coarse grid, so that ties and gaps of exactly 24 hours are common.
"""

import csv
import datetime
import io
import random
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, LIMIT_NAMES
from ledgersift.sources.deliveries import HEADER
from ledgersift.sources.tables import TABLE_SCHEMAS, TRANSACTION_COLUMNS, table_path
from tests.helpers import at, deposit, withdrawal


def address(label):
    return f"T{label}".replace("0", "Z").ljust(34, "A")


OMNIBUS, SERVICE = "OMNIBUS", address("SERV")
USERS = [f"U{n:02}" for n in range(40)] + [
    "u01",
    " U01",
    "",
    "Ü",
    "Ｕ",
    "\U0001d4b0",
    None,
]
HIGH_TRAFFIC_ADDRESSES = [address(f"SAMESTART{n}") for n in range(8)] + [
    "",
    " ",
    SERVICE.lower(),
    None,
]
LOW_TRAFFIC_ADDRESSES = [address(f"Q{n}") for n in range(150)]
USER_NAMES = [
    "Plain Name",
    'Comma, "Quote"',
    "Back\\slash\\",
    "Line\nbreak\r\n",
    " pad ",
    "名",
    "",
    None,
]
DIRECTIONS = ["withdrawal"] * 26 + ["deposit"] * 11 + ["Withdrawal", "fee", None]
ASSETS = ["BTC"] * 5 + ["ETH"] * 4 + ["btc", None]
BOUNDARY_AMOUNTS = (
    """0 -1200.50 0.01 100 1000 40000 45000 49999.99 50000 55000 75000 80000 89999.99
    90000 95000.50 99999.99 100000 162400.50 400000 500000 -500000 1000000""".split()
)
MAX_AMOUNT = "9999999999999999.99"
# The third week is empty.
DAYS = [0, 1, 2, 5, 6, 7, 8, 13, 21, 22]
MALFORMED_LINES = [
    None,
    "",
    HEADER,
    "7,U01,too,few",
    "8,U01,n,deposit,BTC,1,,2026-03-02 00:00:00,extra",
    '9,U01,"open,deposit,BTC,1,,2026-03-02 00:00:00',
    "x,U01,n,deposit,BTC,1,,2026-03-02 00:00:00",
    "10,U01,n,withdrawal,BTC,NaN,,2026-02-30 00:00:00",
    "11,U01,n,deposit,BTC,99999.995,,2026-03-02 24:00:00",
]


def generate_tables(seed=5):
    """Return the rows of every table, as lists of dicts."""
    rng = random.Random(seed)
    transfers = _generate_transfers(rng)
    return {
        "transfers": transfers,
        "transfer_lines": _generate_transfer_lines(rng, transfers),
        "transfer_fixes": _generate_fixes(rng),
        "accounts": _accounts(rng),
        "chain_hops": _generate_hops(rng),
        "outside_flags": _generate_external_flags(rng),
        "case_reviews": _generate_reviews(rng),
        "threshold_sets": _generate_threshold_sets(),
        "watched_addresses": _generate_watchlist_entries(rng),
        "documents": _generate_documents(),
    }


def write(output_dir, tables):
    """Write ``tables`` to ``output_dir``. Any table not provided is written empty."""
    for name in TABLE_SCHEMAS:
        write_table(table_path(output_dir, name), name, tables.get(name, []))
    return str(output_dir)


def write_table(path, name, rows):
    """Write ``rows`` as one Parquet file with the schema of the table ``name``."""
    with duckdb.connect() as conn:
        columns = TABLE_SCHEMAS[name].replace("timestamp_ntz", "timestamp")
        conn.execute(f"CREATE TABLE shape ({columns})")
        schema = pa.table(conn.table("shape")).schema
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _random_timestamp(rng):
    if rng.random() < 0.03:
        return rng.choice([None, None, datetime.datetime(1970, 1, 1)])
    hours = 24 * rng.choice(DAYS) + rng.choice([0, 1, 2, 2.5, 3, 12, 23])
    return at(hours, microseconds=rng.choice([0] * 8 + [-1, 1]))


def _random_amount(rng):
    if rng.random() < 0.04:
        return None
    if rng.random() < 0.4:
        return Decimal(rng.choice(BOUNDARY_AMOUNTS))
    return Decimal(rng.randrange(1, 900_000)) / 100


def _random_transaction(rng, tx_id):
    return {
        "tx_id": tx_id,
        "user_id": OMNIBUS if rng.random() < 1 / 3 else rng.choice(USERS),
        "user_name": rng.choice(USER_NAMES),
        "direction": rng.choice(DIRECTIONS),
        "asset": rng.choice(ASSETS),
        "amount_usd": _random_amount(rng),
        "to_address": rng.choice(
            rng.choice([[SERVICE], HIGH_TRAFFIC_ADDRESSES, LOW_TRAFFIC_ADDRESSES])
        ),
        "ts": _random_timestamp(rng),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 12)
    return rng.sample(rows, len(rows))


def _build_planted_patterns():
    """Return transaction patterns that random generation would not produce."""
    return [
        *(withdrawal("WHALE", MAX_AMOUNT, at(n / 2)) for n in range(12)),
        *(withdrawal("MIDNIGHT", 10, at(21.5 + n)) for n in range(6)),
        *(
            withdrawal(f"TWIN{n % 2}", 10, at(30 * n), address(f"P{n // 2}"))
            for n in range(7)
        ),
        *(deposit(f"CALM{n}", 10, at(n)) for n in range(70)),
        withdrawal("U00", 10, at(0), address("RELAY1")),
        *(withdrawal("HASTY", 10, at(days=n), address("LATE")) for n in (0, 1, 22)),
        *(deposit("SLEEPER", 50_000, at(days=n)) for n in (0, 10, 21)),
    ]


def _generate_transfers(rng):
    rows = [_random_transaction(rng, tx_id) for tx_id in range(900)]
    rows += [
        _random_transaction(rng, tx_id) | row
        for tx_id, row in enumerate(_build_planted_patterns(), 900)
    ]
    for row in rows:
        delay = datetime.timedelta(hours=rng.choice([0] * 6 + [-1, 1, 24, 25, 200]))
        row["booked_at"] = (row["ts"] or at(0)) + delay
    duplicate_row = rows[0] | deposit("ECHO", 95_000, at(0), tx_id=-1)
    return _add_duplicates(rng, rows) + [duplicate_row, duplicate_row]


def _to_csv_line(row):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row[name] for name in TRANSACTION_COLUMNS)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_transfer_lines(rng, transfers):
    rows = [
        _random_transaction(rng, rng.randrange(850, 1300)) for _ in range(400)
    ] + transfers[:40]
    lines = _add_duplicates(rng, [*map(_to_csv_line, rows), *MALFORMED_LINES])
    return [
        {
            "line_id": n,
            "file_name": f"desk{n % 5}",
            "received_at": at(n % 5 // 2),
            "raw_line": line,
        }
        for n, line in enumerate(lines)
    ]


def _generate_fixes(rng):
    fix_kinds = ["amend"] * 6 + ["cancel"] * 4 + ["Amend", None]
    fixes = [
        _random_transaction(rng, rng.randrange(800, 1050))
        | {
            "fix_id": n,
            "fix_kind": rng.choice(fix_kinds),
            "fixed_at": at(rng.randrange(3)),
        }
        for n in range(150)
    ]
    return _add_duplicates(rng, fixes)


def _accounts(rng):
    return [
        {
            "user_id": user_id,
            "segment": rng.choice(["personal", "trader", "unknown", None]),
            "set_name": rng.choice(
                ["standard", "strict", "o'clock", "draft", "gone", None]
            ),
            "deposit_address": (
                address("HME")
                if user_id == "U00"
                else rng.choice(LOW_TRAFFIC_ADDRESSES[:20])
            ),
        }
        for user_id in [OMNIBUS, "IDLE", "CALM1", "CALM2", *USERS[:35]]
    ] + [{"user_id": "U39"}]


def _generate_hops(rng):
    endpoints = [*LOW_TRAFFIC_ADDRESSES[:90], *[SERVICE] * 15, None]
    rows = [
        (
            rng.choice(endpoints),
            rng.choice(endpoints),
            _random_amount(rng),
            _random_timestamp(rng),
        )
        for _ in range(190)
    ]
    relays = [address(label) for label in ("RELAY1", "RELAY2", "HME", "RELAY1")]
    rows += [(relays[n], relays[n + 1], Decimal(5), at(24 * n + 24)) for n in range(3)]
    for n, amount in enumerate(["125", "100", "100", "150", "119.99", "119.99"]):
        payer = address(f"PEEL{n}")
        payee = address(f"PEEL{n + 1}")
        rows += [
            (payer, payee, Decimal(amount), at(24 * n)),
            (payer, SERVICE, Decimal(1), at(0)),
        ]
    columns = ("from_address", "to_address", "amount_usd", "ts")
    hops = [dict(zip(columns, row), hop_id=n) for n, row in enumerate(rows)]
    return _add_duplicates(rng, hops)


def _generate_external_flags(rng):
    flags = [
        {
            "user_id": rng.choice(USERS),
            "rule_code": rng.choice(
                ["DEVICE_SHARING", "device_sharing", "STRUCTURING", "Ü"]
            ),
            "severity": rng.choice(["LOW", "MEDIUM", "HIGH", "CRITICAL", "high", None]),
            "detail": rng.choice(["signed in from a shared device", None]),
            "evidence": rng.choice(USER_NAMES),
        }
        for _ in range(80)
    ]
    return _add_duplicates(
        rng, [*flags, {"user_id": "WEIGHTLESS", "rule_code": "TRIAL"}]
    )


def _generate_reviews(rng):
    return [
        {
            "review_id": n,
            "user_id": rng.choice(
                [*USERS[:40], "STRANGER", *(f"CALM{k}" for k in range(20))]
            ),
            "closed_at": rng.choice([at(days=60), at(days=84), at(days=90), None]),
            "suspicious": rng.choice([True, False, False, None]),
        }
        for n in range(110)
    ]


def _generate_threshold_sets():
    defaults = {name: getattr(DEFAULT_THRESHOLDS, name) for name in LIMIT_NAMES}
    overrides_by_set = {
        "standard": {},
        "strict": {
            "large_amount": Decimal("50000.50"),
            "band_low": Decimal(40_000),
            "band_min_count": 1,
            "daily_withdrawal_limit": 2,
            "velocity_amount": Decimal(100_000),
            "velocity_hours": 72,
            "shared_min_users": 3,
        },
        "o'clock": {
            "forward_hours": 1,
            "forward_min_deposit": Decimal(1),
            "forward_ratio_high": 9,
        },
        "draft": {"band_low": None, "velocity_hours": 0},
        "endless": {"forward_ratio_high": float("inf")},
        "undefined": {"forward_ratio_low": float("nan")},
    }
    return [
        defaults | overrides | {"set_name": name}
        for name, overrides in overrides_by_set.items()
    ]


def _generate_watchlist_entries(rng):
    return [
        {
            "entry_id": n,
            "address": rng.choice(
                [SERVICE, *HIGH_TRAFFIC_ADDRESSES[:2], *LOW_TRAFFIC_ADDRESSES[:6]]
            ),
            "category": rng.choice(["mixer", "scam", None]),
            "listed_at": rng.choice([None, at(24), at(days=7)]),
            "delisted_at": rng.choice([None, at(48), at(days=8)]),
        }
        for n in range(16)
    ] + [{"entry_id": 16, "address": address("LATE"), "listed_at": at(days=31)}]


def _generate_documents():
    texts = [
        "Report structured transactions below the threshold.",
        "Shared devices.",
        "",
        None,
    ]
    return [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
