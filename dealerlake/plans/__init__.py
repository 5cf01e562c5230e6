"""Batch jobs: each takes a session and the folder of source tables."""
