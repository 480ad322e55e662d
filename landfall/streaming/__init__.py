"""The landing job as a Structured Streaming query."""
