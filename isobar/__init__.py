"""isobar: batch and streaming jobs over fixed-width weather observation files.

The package turns raw observation and station list lines into typed tables,
reports their data quality, finds temperature maxima, joins readings to
station names, sorts and indexes readings by temperature for keyed lookup,
and packs, partitions and recompresses files.  Every job is a composition of
DataFrame operators that Spark plans and runs on a cluster.

Layout:

* ``isobar.functions``: column expressions for the fixed-width formats.
* ``isobar.sources``: readers for tables, text files, whole files and
  key-value containers.
* ``isobar.sinks``: writers for delimited text, containers, partitioned
  folders and replaceable outputs.
* ``isobar.operators``: DataFrame-to-DataFrame steps.
* ``isobar.plans``: complete jobs, each a function of (spark, tables folder).
* ``isobar.streaming``: the same jobs over observation lines as they arrive.
"""

__version__ = "0.1.0"
