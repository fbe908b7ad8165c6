"""buzzcube: topic-mention counting for multilingual posts on Spark.

Posts are matched against a per-language term table and counted into an
additive monthly mention cube, from which rate reports, rankings and daily
profiles are computed.  See ``buzzcube.plans.queries`` for ready-made jobs
taking ``(spark, data_dir)`` and the sub-packages for the building blocks:

* ``functions`` - column expressions (tokens, hours, months, ratios);
* ``sources``   - table readers, the term table, feed parsing, sinks;
* ``operators`` - de-duplication, matching, cube, reports, quality, authors, terms;
* ``plans``     - jobs that write tables, named queries, the SQL function;
* ``streaming`` - the cube, feed ingest and hourly windows as streams.
"""

__version__ = "0.1.0"
