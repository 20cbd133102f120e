"""Jobs that ingest, merge, partition and monitor the input feeds."""
