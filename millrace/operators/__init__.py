"""DataFrame transformations: windows, sessions, temporal joins, running aggregates, late data and data layout.

DataFrames are unordered, so order-dependent operators take explicit ordering columns. Null keys form their own group
in aggregations and never match in joins.
"""
