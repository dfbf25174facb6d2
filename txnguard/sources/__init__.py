"""Readers and writers at the edges: inbound files, the event topic and split outputs."""
