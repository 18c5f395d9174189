"""Trend reports on topics, keywords, phrases, tags and authors over time.

Each report first aggregates the corpus into counts per calendar period. Window functions and dense
grids then operate on those counts, whose cardinality is bounded by the calendar and the vocabulary.
"""
