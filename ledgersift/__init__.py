"""Explainable anti-money-laundering screening of deposits and withdrawals on Apache Spark."""

from ledgersift.rules.catalog import RULES, Rule
from ledgersift.rules.scoring import risk_scores
from ledgersift.rules.screening import screen
from ledgersift.rules.thresholds import Thresholds
from ledgersift.sources.transactions import conform, read_transactions

__all__ = [
    "RULES",
    "Rule",
    "Thresholds",
    "conform",
    "read_transactions",
    "risk_scores",
    "screen",
]
