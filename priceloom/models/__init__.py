"""Statistical models and optimisers that validate, refine or extend the linear demand curves."""
