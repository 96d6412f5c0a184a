"""Warehouse models, reports and jobs, each a function of DataFrames."""
