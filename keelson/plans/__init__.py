"""The jobs of the smart-home schema, each a function of (spark, folder) returning a DataFrame."""
