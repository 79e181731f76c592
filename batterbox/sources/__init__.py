"""Reading and writing: extracts, exchange formats, saved pages and state."""
