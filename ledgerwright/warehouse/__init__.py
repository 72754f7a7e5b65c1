"""Procedures that modify stored tables. Each commits its changes atomically."""
