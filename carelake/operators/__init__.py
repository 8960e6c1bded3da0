"""Schema-agnostic DataFrame operators.

Each operator is a lazy function from DataFrames to a DataFrame; none of
them collects rows to the driver.
"""
