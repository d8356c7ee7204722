"""The analyses, each a lazy DataFrame plan over the input tables."""
