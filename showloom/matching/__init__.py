"""Fuzzy matching of names and titles across spelling and formatting variations."""
