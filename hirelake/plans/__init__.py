"""Batch jobs that read one data lake layer, write the next and report the results."""
