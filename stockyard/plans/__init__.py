"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. They read the tables with their
declared schemas, apply one operator with its default parameters and return the
result DataFrame (lazily; nothing is collected).
"""
