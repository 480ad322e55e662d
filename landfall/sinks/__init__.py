"""Outputs: time-partitioned topic tables with a commit log, and monitoring rows."""
