"""Grouping of related account records and customer names."""
