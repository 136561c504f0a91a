"""Readers for the rating tables, raw text files and saved snapshots."""
