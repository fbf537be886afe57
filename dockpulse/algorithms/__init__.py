"""Skew-resistant distributed algorithms used by operators and sources."""
