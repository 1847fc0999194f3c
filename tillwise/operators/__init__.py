"""Transformations from DataFrames to DataFrames and fitted models."""
