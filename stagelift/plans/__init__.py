"""Jobs that compose operators to read, transform and validate stored tables."""
