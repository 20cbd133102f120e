"""Jobs that process fire sensor readings."""
