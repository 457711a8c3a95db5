"""Continuous landing of extract files and running monthly totals (Structured Streaming)."""
