"""Convenience wrappers for the jobs: each takes an input folder and returns the job's stored output.

They write to a new scratch folder, so they are safe to run on any input. To persist the result,
call the job in `fieldwright.plans` or `fieldwright.streaming` with your own target.
"""
