"""Structured Streaming runner that folds newly landed fetches into the warehouse."""
