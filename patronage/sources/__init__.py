"""Input data readers and storage for job outputs."""
