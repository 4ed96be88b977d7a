"""End-to-end jobs. Each takes a Spark session and a data folder and returns a DataFrame."""
