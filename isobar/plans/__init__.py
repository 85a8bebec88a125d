"""Complete jobs.

Each job reads the input tables from a folder of ``<name>.parquet`` datasets,
writes its output under the shared work folder and returns the result as a
DataFrame.  The reference SQL beside each job states the same result in
DuckDB terms, for tests.

Modules: ``observations`` (record-level jobs), ``yearly_max``, ``quality``
(data-quality reports), ``stations`` (station list and name joins),
``temperature_index`` (containers, sorts, index and lookups),
``station_folders``, ``pairs``, ``files``, ``deliveries`` (files delivered
again) and ``climate`` (long-term views).
"""
