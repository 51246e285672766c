"""Readers and writers for every layer of the data lake."""
