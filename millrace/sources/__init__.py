"""Readers and writers for feed tables, text files, partitioned directories and custom data sources."""
