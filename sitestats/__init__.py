"""sitestats: cookie-free web analytics on Spark.

Tracking requests become pseudonymous pageview and custom-event tables;
those tables feed traffic reports, daily rollups under a retention policy,
CSV and JSON exports, and streaming live counts.  Every job is a plain
function over DataFrames, so Catalyst plans the whole pipeline.

Layout:
    sources    -- declared schemas, table readers, the fact store and writers
    functions  -- column expressions (site cleaning, IPs, user agents, URLs)
    operators  -- DataFrame-to-DataFrame jobs (gates, joins, throttle, reports)
    plans      -- end-to-end pipelines: ingest, maintenance, and the job catalogue
    streaming  -- Structured Streaming forms of ingest, beacons and live counts
"""

__version__ = "0.1.0"
