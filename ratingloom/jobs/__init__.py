"""Batch jobs that run operators against caller-supplied input and output locations."""
