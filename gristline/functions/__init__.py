"""Column functions. All use native Spark expressions, except those for tail probabilities and HTML entities."""
