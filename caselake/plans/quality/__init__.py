"""Data quality: rule checks, the validated reporting database and audit samples."""
