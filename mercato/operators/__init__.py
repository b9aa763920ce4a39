"""Reusable relational operators: checked joins, roll-ups, semi/anti joins, top-k, medians, quality counts."""
