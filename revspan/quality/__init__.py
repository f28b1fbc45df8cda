"""Data quality tests for the built tables and audits of the source billing data."""
