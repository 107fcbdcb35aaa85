"""welldeck: well production, pump and delivery analytics as Spark DataFrame jobs.

The package is organised by what the code does:

- ``sources``   declared raw schemas, typed loading, the date-partitioned lake and
                the run-directory store that marts are published to;
- ``functions`` column expressions shared by every job;
- ``operators`` DataFrame -> DataFrame building blocks (cleaning, statistics,
                ordering, joins, audits, time-series checks);
- ``models``    the flow, anomaly, failure-risk and delivery-delay models;
- ``plans``     marts, dashboard datasets and the end-to-end jobs;
- ``streaming`` Structured Streaming jobs over the telemetry feed.
"""

from welldeck.session import get_session, shared_dir

__all__ = ["get_session", "shared_dir"]
