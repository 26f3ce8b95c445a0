"""Transformations from DataFrames to DataFrames, from which jobs and reports are composed.

Those that must look at the data to choose a plan, or that store an intermediate result, run jobs when called.
"""
