"""Structured Streaming jobs over landed review lines.

Every job reads landed Parquet files as a stream, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point: a restart
resumes after the last committed batch, and a replayed batch changes
nothing.  ``run_available`` processes everything landed so far and stops,
which is how scheduled runs and tests drive the jobs.
"""
