"""Models trained on historical order and article data."""
