"""Reusable DataFrame operators. Each takes and returns a DataFrame and stays lazy unless noted."""
