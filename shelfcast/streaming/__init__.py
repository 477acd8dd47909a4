"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run and returns its current result,
unless ``pace`` configures it to keep polling. When restarted with the same ``output_dir``, it
resumes from its checkpoint with exactly-once semantics.
"""
