"""postlens: Spark jobs for social-media post events.

Posts, their geolocation and the profile of the account that made them arrive
as three record types sharing one 64-bit key.  The package cleans them with one
set of DataFrame transformations shared by batch and Structured Streaming,
stores the cleaned tables, and answers questions about category popularity,
follower reach and user growth by country, year and age group.

Layout:

* ``functions``  -- column expressions (sentinels, follower counts, times,
  age bands, JSON envelopes and payload decoding)
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning,
  deduplication, top-n per group, medians, key-order ranks, sampling)
* ``sources``    -- reading and writing landed tables, topic folders,
  stored tables, message sinks and JDBC sources
* ``plans``      -- the analytical questions, data-quality reports and the
  batch jobs, each runnable over a folder of landed tables
* ``streaming``  -- record decoding, stateful ingest, windowed monitoring
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
