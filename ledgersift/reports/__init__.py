"""Reports on screening results for managers, analysts, auditors and data owners."""
