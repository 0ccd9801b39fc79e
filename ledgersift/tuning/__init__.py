"""Threshold tuning: what-if analysis, below-the-line testing, backtesting and drift detection."""
