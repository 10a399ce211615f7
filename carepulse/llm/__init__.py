"""Preparing text corpora for language-model training: deduplication, filters, mixing, packing.

Every operator takes a documents table (an id, a text and any other columns) and returns a
DataFrame. Nothing else in carepulse imports this package.
"""
