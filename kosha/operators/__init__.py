"""Domain operators: DataFrames in, a DataFrame out."""
