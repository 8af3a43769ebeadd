"""Readers and writers for captures, samples, splits, requests and metrics files."""
