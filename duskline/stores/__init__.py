"""Storage backends for readings and results: Parquet, CSV segments and SQL databases."""
