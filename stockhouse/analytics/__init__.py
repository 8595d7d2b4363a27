"""Read-only reports. Each is a function that takes DataFrames and returns a DataFrame."""
