"""Batch jobs that chain operators to transform one persisted dataset into the next."""
