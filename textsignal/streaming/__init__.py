"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output folder, processes all available data and returns
the stored result. Rerunning with the same folder resumes from the last checkpoint.
"""
