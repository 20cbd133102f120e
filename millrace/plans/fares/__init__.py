"""Jobs that process taxi fares and tips."""
