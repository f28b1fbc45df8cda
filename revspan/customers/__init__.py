"""Customer-level analyses, keyed by exact customer name regardless of attribute changes."""
