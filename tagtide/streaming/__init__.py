"""Structured Streaming jobs. Each one resumes from its checkpoint and tolerates retries."""
