"""Jobs: each reads the trip tables under a base folder, composes operators,
and returns the result DataFrame (and, for load jobs, writes the tables)."""
