"""Column functions: days late, exact interest rounding, printed values."""
