"""Recovery of the tables from a backup and the request log."""
