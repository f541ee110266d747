"""Named jobs and reports over the landed tables.

Each public function here takes a SparkSession and the folder holding the
landed tables (one Parquet dataset per table) and returns a DataFrame.
"""
