"""Whole jobs: each function reads the tables under a data folder and returns a DataFrame."""
