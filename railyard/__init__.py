"""railyard: freight-fleet analytics as composable Spark DataFrame operators.

The package turns the raw operational tables of a rail freight operator (wagon
register, routes, trip log, cargo consignments and maintenance log) into the
reports a fleet team reads: utilization and idle time, route and zone delays,
loading efficiency, maintenance risk, per-wagon scorecards and one overall
health verdict, plus the profiling, curation and streaming jobs that feed them.

Layout:

* ``sources``   declared schemas, table readers, CSV exchange, stored tables
* ``functions`` column expressions shared by the operators
* ``operators`` DataFrame -> DataFrame analyses
* ``plans``     end-to-end jobs that read a folder of tables and run operators
* ``streaming`` Structured Streaming versions of the incremental reports
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
