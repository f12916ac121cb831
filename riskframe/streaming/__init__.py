"""Structured Streaming jobs.

Each job processes all available input and returns its stored result. Rerunning with the same `output_dir`
resumes from the last checkpoint without losing or duplicating rows.
"""
