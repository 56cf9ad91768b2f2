"""Structured Streaming versions of the stateful jobs.

Each job reads a folder of landed topic files as a stream, keeps its
progress and state in a checkpoint folder, and writes its output so that a
stop and restart neither loses nor repeats a record.  ``run_*`` functions
process what is available and return; ``read_*`` functions load the result.
"""
