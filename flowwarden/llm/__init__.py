"""Operators that turn web pages and raw text into training data for language models.

The rest of the library does not depend on this package. See README.md in this directory for usage.
"""
