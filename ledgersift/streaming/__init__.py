"""Real-time transaction monitoring with Structured Streaming.

No job uses a watermark, because late-arriving transactions must still be screened. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
