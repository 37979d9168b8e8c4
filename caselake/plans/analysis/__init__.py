"""Analyses of client reach, service usage and client outcomes."""
