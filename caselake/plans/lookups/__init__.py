"""Lookups for the entry forms: pick lists and client search."""
