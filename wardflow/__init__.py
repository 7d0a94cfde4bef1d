"""wardflow: hospital capacity and quality ETL and reporting on Spark.

The package loads two raw feeds (weekly HHS capacity lines and quarterly
hospital quality releases) into four stored tables, quarantines lines that
break capacity rules, checks keys and constraints before any write, and
builds the weekly dashboard datasets, all as DataFrame plans.

Layout:

* ``schemas``     table and feed schemas, column maps, constraint lists
* ``functions``   column expressions (parsing, fractions, labels, messages)
* ``sources``     reading feeds and tables, and the versioned table store
* ``operators``   DataFrame -> DataFrame building blocks
* ``plans``       named jobs over a table directory, one per query
* ``streaming``   Structured Streaming ingest of arriving files
"""

__all__ = ["schemas"]
