"""Batch jobs that read their input from storage and publish their output to storage."""
