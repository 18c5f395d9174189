"""Batch jobs that read input tables, publish output tables and report what they wrote."""
