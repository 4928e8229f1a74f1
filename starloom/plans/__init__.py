"""Models of the star schema, as functions from DataFrames to DataFrames."""
