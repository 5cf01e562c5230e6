"""Readers for lake tables and landed feed files."""
