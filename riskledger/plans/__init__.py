"""Runnable queries and jobs: each takes a session and the folder of raw extracts."""
