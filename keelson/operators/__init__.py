"""Table-level operators: pure functions from DataFrames to DataFrames, generic over column names."""
