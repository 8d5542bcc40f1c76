"""Reusable DataFrame transforms that can be chained with ``DataFrame.transform``."""
