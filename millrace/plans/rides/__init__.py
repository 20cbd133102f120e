"""Jobs that process taxi ride START and END events."""
