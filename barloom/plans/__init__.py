"""Batch jobs and reports, composed from the operators and sources."""
