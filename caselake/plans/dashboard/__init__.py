"""The executive dashboard: monthly feeds, the panels built from them, and their exports."""
