"""Maintenance jobs for existing rows: updates, deletes, key changes and merges."""
