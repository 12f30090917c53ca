"""End-to-end batch jobs. Each reads, transforms, writes and validates, failing if any step does."""
