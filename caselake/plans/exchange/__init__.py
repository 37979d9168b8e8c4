"""Table import and export: JSON exports, database snapshots and read-optimised layouts."""
