"""Named jobs: each takes (spark, folder of Parquet tables) and returns a DataFrame."""
