"""Library tests and helpers for building small test tables."""
