"""Data cleaning and wind prediction for hourly weather reports."""
