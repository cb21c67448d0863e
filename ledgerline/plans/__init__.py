"""End-to-end jobs over a folder of tables.

Each job takes a Spark session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that publish a
file or table also take the output location.
"""
