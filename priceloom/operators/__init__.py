"""Pure DataFrame transformations that compute pricing, profit and ad metrics."""
