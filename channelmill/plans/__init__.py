"""Jobs that read from and write to storage. Each is safe to interrupt at any point and rerun."""
