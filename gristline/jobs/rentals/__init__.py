"""Rental listing jobs: snapshot ingestion, price reports and price models."""
