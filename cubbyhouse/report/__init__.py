"""Reporting layer: fact tables, dimensions, summaries and selections, using the report's table and column names."""
