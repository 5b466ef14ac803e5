"""Batch operators: plain DataFrame-to-DataFrame functions, composed into the named jobs."""
