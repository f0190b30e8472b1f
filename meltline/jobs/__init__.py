"""Runnable jobs: each takes a session and the folder holding the plant tables and returns a DataFrame."""
