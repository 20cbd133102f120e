"""Jobs that join rides with fares."""
