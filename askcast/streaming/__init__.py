"""Streaming jobs. Each takes a stream and an output folder, and returns the started query.

Each job stores its checkpoint in its output folder, so restarting with the same folder resumes it.
By default a job processes all available data and stops; pass ``every="5 minutes"`` to keep it
running at that trigger interval.
"""
