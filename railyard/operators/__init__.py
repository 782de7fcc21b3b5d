"""Fleet analyses: pure functions from DataFrames to a DataFrame.

Every operator takes the raw tables it needs and returns a lazy DataFrame;
thresholds are keyword arguments. Operators never collect rows to the driver
and never change session settings.
"""
