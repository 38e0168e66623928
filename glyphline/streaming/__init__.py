"""Structured Streaming jobs. Each returns a running query that resumes from its reader group's checkpoint."""
