"""DataFrame transformations: each function takes DataFrames and returns a DataFrame."""
