"""Input tables, the ad-click log source and the result sinks."""
