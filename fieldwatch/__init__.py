"""Spark jobs that turn stored paper feeds and repository searches into a research corpus."""

__version__ = "0.1.0"
