"""Price plan records, constraints, recommendations and experiments."""
