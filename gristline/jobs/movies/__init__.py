"""Movie catalogue, ratings and recommendation jobs."""
