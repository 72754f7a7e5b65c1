"""Accounting transformations that take DataFrames or a ledger and return DataFrames."""
