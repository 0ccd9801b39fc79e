"""Rule catalog: the trigger condition, severity and alert templates of each rule."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersift.rules import findings

# The points that one alert of each severity adds to a risk score.
SEVERITY_WEIGHTS = {"LOW": 1, "MEDIUM": 2, "HIGH": 4, "CRITICAL": 8}

RuleDetector = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Rule:
    """A rule that raises one alert for each row of its findings where ``fires`` is true.

    ``find`` is a detector as described in ``ledgersift.rules.findings``; rules with the same
    detector share its output. ``fires`` is a SQL predicate on the findings. ``detail`` and
    ``evidence`` are templates rendered from the findings (see ``ledgersift.functions.text``).
    ``subject`` is the key column: an alert depends only on transactions with the same key, which
    tells incremental jobs what to rescreen after a change.
    """

    code: str
    label: str
    severity: str
    find: RuleDetector
    fires: str
    detail: str
    evidence: str
    subject: str = "user_id"

    def __post_init__(self) -> None:
        if not self.code.isidentifier():
            raise ValueError(f"a rule's code must be one word, not {self.code!r}")
        if self.severity not in SEVERITY_WEIGHTS:
            raise ValueError(
                f"rule {self.code} has the unknown severity {self.severity!r}"
            )

    @property
    def weight(self) -> int:
        """The points that one of the rule's alerts adds to a risk score."""
        return SEVERITY_WEIGHTS[self.severity]


# Downstream case management systems depend on these codes, labels, severities and templates.
LARGE_TRANSACTION = Rule(
    code="LARGE_TRANSACTION",
    label="Large transaction",
    severity="MEDIUM",
    find=findings.amount_totals,
    fires="n_large > 0",
    detail="{n_large} transaction(s) >= {large_amount:usd}",
    evidence="max {max_large_usd:usd}, total {large_usd:usd}",
)
STRUCTURING = Rule(
    code="STRUCTURING",
    label="Structuring",
    severity="HIGH",
    find=findings.amount_totals,
    fires="n_band >= band_min_count",
    detail=(
        "{n_band} transactions in the {band_low:usd}-{band_high:usd} band (just below threshold)"
    ),
    evidence="amounts: {first_band.usd:usd_list}",
)
RAPID_FIRE = Rule(
    code="RAPID_FIRE",
    label="Rapid-fire",
    severity="HIGH",
    find=findings.busiest_days,
    fires="busiest IS NOT NULL",
    detail="up to {busiest.n} withdrawals in a single day (> {daily_withdrawal_limit})",
    evidence="busiest day: {busiest.day}",
)
HIGH_VELOCITY = Rule(
    code="HIGH_VELOCITY",
    label="High velocity",
    severity="HIGH",
    find=findings.outflow_windows,
    fires="peak IS NOT NULL",
    detail="{velocity_hours}h outflow reached {peak.usd:usd} (>= {velocity_amount:usd})",
    evidence="total period outflow {outflow_usd:usd}",
)
SHARED_ADDRESS = Rule(
    code="SHARED_ADDRESS",
    label="Shared address",
    severity="CRITICAL",
    find=findings.paid_addresses,
    fires=findings.IS_SHARED,
    detail="withdrew to address used by {n_users} distinct users (possible mixer/P2P exchanger)",
    evidence="address {to_address:short} shared by {n_users} users",
    subject="to_address",
)
PASS_THROUGH = Rule(
    code="PASS_THROUGH",
    label="Pass-through",
    severity="HIGH",
    find=findings.outflow_windows,
    fires="forwarded IS NOT NULL",
    detail=(
        "{forwarded.usd:usd} deposit forwarded out within {forward_hours}h "
        "({forwarded.sent_usd:usd}, {forwarded.ratio:percent})"
    ),
    evidence=(
        "deposit at {forwarded.ts:minute} -> {forwarded.ratio:percent} sent on (possible layering)"
    ),
)

RULES = (
    LARGE_TRANSACTION,
    STRUCTURING,
    RAPID_FIRE,
    HIGH_VELOCITY,
    SHARED_ADDRESS,
    PASS_THROUGH,
)
RULE_CODES = tuple(rule.code for rule in RULES)
# Rules that depend only on the user's own transactions.
ACCOUNT_RULES = tuple(rule for rule in RULES if rule.subject == "user_id")
