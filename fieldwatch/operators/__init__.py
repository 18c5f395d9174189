"""Reusable DataFrame transformations for documents, keywords, topics, search and ranking."""
