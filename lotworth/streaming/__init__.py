"""Streaming jobs.

Each job processes all available data and then stops. When rerun with the same ``output_dir``, it
resumes from its checkpoint and processes only new data.
"""
