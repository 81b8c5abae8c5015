"""Jobs that process timestamped usage events."""
