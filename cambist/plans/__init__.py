"""Batch jobs that read a storage root, apply operators and publish the result."""
