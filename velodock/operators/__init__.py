"""Reusable relational operators: deduplication, snapshots, upserts and checks."""
