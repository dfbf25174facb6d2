"""Runnable jobs: each function takes a session and the folder holding the tables.

``inbound`` covers inbound transaction files, ``topic`` topic messages,
``landed`` the landed history, ``generated`` synthetic test data and
``streams`` the Structured Streaming jobs. Constants ending in ``_SQL`` state
a job's result in plain SQL over the same tables, for cross-checking with an
independent engine.
"""
