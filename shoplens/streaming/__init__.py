"""The real-time ad-click application on Structured Streaming."""
