"""Batch jobs over the post archive, the landed feed and stored topic logs."""
