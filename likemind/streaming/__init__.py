"""Structured Streaming jobs that incrementally update tables from files in landing directories.

Each job processes the files added since its last run and stops, unless it is given an ``interval``.
Checkpoints and state are stored in the output directory, so rerunning a job resumes where it left off.
No watermarks are used, so late data is never dropped.
"""
