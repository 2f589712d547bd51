"""Readers for topic dumps and shared tables, batch and streaming."""
