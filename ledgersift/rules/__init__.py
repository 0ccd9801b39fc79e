"""Explainable rule engine: thresholds, the six rules, their alerts and the additive risk score."""
