"""DataFrame transformations for cases where a single built-in Spark operation does not scale.

Operators are domain-agnostic and take column names as arguments. All assume the data may be heavily skewed:
a single hot key, or duplicates of a single row, may account for a large share of the input.
"""
