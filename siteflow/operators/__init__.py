"""Operators: functions from DataFrames to DataFrames, composable with `df.transform`."""
