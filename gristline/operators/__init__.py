"""DataFrame transformations that do not require an entire group to fit in a single task."""
