"""Jobs that take in their tables as streams."""
