"""Data quality profiling, audits and integrity checks."""
