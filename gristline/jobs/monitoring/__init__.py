"""Monitoring jobs for deployed models: quality, drift and outliers."""
