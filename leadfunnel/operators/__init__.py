"""DataFrame transformations for cleaning, data quality checks and reports.

Most are lazy and only build a query plan. Those that need information about the data first, such as a lookup
table's size or the stage numbers in use, eagerly run a small job when called.
"""
