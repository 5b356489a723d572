"""Column expressions for missing values, text, lists, dates, numbers, keys and CSV records.

All expressions are row-level and never fail on invalid input, so they work in both batch and
streaming jobs, with ANSI mode on or off.
"""
