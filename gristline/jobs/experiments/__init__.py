"""A/B tests, interval estimates and market comparisons on logged requests."""
