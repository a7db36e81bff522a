"""Graph operators: functions that take DataFrames or a Graph and return a DataFrame."""
