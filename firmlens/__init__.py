"""firmlens: Spark jobs for a professional-services firm's staff, time, project and cost data.

Subpackages: ``sources`` (reading and writing tables), ``functions`` (shared
column expressions), ``operators`` (DataFrame-in, DataFrame-out building
blocks), ``plans`` (jobs over a source of tables) and ``streaming`` (the
timesheet feed as a stream). Run ``python -m firmlens --list`` for the jobs.
"""
