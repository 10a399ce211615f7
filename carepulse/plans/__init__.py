"""Whole jobs and the named queries that run them from a folder of clinic tables."""
