"""Jobs for user accounts and roles. Passwords are out of scope."""
