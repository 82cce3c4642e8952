"""Rolling features and summary statistics for washing machine sensor data."""
