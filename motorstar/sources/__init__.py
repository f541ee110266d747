"""Readers for landed sources: archives, paged JSON responses, delimited text, XML, Parquet layers."""
