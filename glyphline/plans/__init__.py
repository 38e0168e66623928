"""Retryable multi-step jobs that read from storage and write results."""
