"""Incremental updates that apply new lines and corrections to stored tables without a full rebuild."""
