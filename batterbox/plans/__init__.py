"""Whole jobs: each reads the input tables of a data folder and returns a DataFrame."""
