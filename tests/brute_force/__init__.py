"""Row-by-row reference implementations of the jobs in plain Python, independent of the library under test.

Each function is named after its job, takes the input tables as lists of rows, and yields the
expected output rows as tuples in column order.
"""
