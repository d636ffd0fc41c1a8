"""Structured Streaming jobs over the declared input tables.

Each job processes all available input, updates its result tables in ``out_dir`` and returns
the current result. Rerunning a job with the same ``out_dir`` resumes from its checkpoint.
No job uses a watermark, because late data must be included no matter how late it arrives.
"""
