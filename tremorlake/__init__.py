"""tremorlake: seismic event feeds as Spark DataFrame jobs.

The package ingests GeoJSON feed responses and CSV snapshots, maintains a raw
and a stage table through repeatable per-file and per-window reloads, and
computes the dashboard and map datasets over them.  Every operator is a
``DataFrame -> DataFrame`` or ``Column -> Column`` function; I/O lives in
``sources`` and ``plans.warehouse``.

Subpackages:

* ``functions``  column expressions (time, place text, formatting, geometry)
* ``sources``    readers and writers (feed responses, snapshot CSV, JDBC)
* ``operators``  analytics, maintenance and audit operators
* ``plans``      multi-step jobs (daily run, backfill, dashboards) and the
                 per-dataset job entry points taking ``(spark, folder)``
* ``streaming``  Structured Streaming ingestion and live statistics
"""

__version__ = "0.1.0"
