"""Inputs: the broker record envelope (batch, file stream or broker), and side tables."""

from landfall.sources.tables import (
    ASSIGNMENT_SCHEMA,
    ENVELOPE_SCHEMA,
    REGISTRY_SCHEMA,
    read_assignment,
    read_commits,
    read_envelope,
    read_registry,
    table_path,
)

__all__ = [
    "ASSIGNMENT_SCHEMA",
    "ENVELOPE_SCHEMA",
    "REGISTRY_SCHEMA",
    "read_assignment",
    "read_commits",
    "read_envelope",
    "read_registry",
    "table_path",
]
