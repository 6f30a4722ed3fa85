"""tunestar: a Spark-native warehouse for a music-streaming service.

It turns raw song-catalog records and user-activity logs into a star schema
(``songplays`` fact; ``users``, ``songs``, ``artists``, ``time`` dimensions),
validates each load before writing it, merges new batches into stored tables,
and answers the service's listening reports -- all as DataFrame plans that
Catalyst optimises and Spark runs in parallel.

Layout:

* ``tunestar.schemas``    -- raw and star schemas, keys and not-null columns
* ``tunestar.sources``    -- readers for raw tables, JSON trees and delimited text
* ``tunestar.functions``  -- column expressions (time parts, ids, names, markers)
* ``tunestar.operators``  -- generic DataFrame operators (arrival-order dedup,
  dense ids, merges, multiset diff, top-k, components)
* ``tunestar.plans``      -- the star builders, reports, checks and warehouse jobs
* ``tunestar.streaming``  -- Structured Streaming versions of the log loads
* ``tunestar.jobs``       -- one entry point per job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
