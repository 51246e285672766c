"""Prepare a text corpus for language model training: filtering, deduplication and layout.

Nothing else in the library depends on this package. See `README.md` in this directory for usage.
"""
