"""Jobs that process text messages."""
