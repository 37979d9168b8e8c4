"""Validated intake of clients, contacts and assessments from requests and uploaded files."""
