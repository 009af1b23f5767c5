"""Warehouse transformations: cleaned feeds, the four daily lists and the aggregates built on them.

Lists and aggregates are lazy DataFrames of intervals. They are expanded to days only when a ``DailyTable``
is read or published, so no step shuffles one row per child and day.
"""
