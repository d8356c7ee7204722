"""Reusable relational operators: size-checked joins and ranking."""
