"""Runnable jobs: each reads the tables from a folder and returns one result DataFrame."""
