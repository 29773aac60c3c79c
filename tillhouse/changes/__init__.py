"""Batch jobs that apply inserts, updates and deletes to a warehouse exactly once."""
