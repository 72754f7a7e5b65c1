"""Forecasts, suggestions and scores learned from the ledger."""
