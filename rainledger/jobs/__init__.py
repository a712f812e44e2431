"""Jobs that modify a lake. Each commits its writes atomically, so a failed job is safe to retry."""
