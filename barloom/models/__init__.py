"""Models fitted to bars and indicators."""
