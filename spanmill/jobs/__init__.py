"""End-to-end jobs that read from and write to caller-supplied paths."""
