"""Building blocks shared by the operators: keys, formulas, curve fitting and skew-safe patterns."""
