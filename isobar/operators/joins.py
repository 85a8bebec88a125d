"""Joins between observation lines and the station list.

The station side is deduplicated first, so every join is many-to-one.  No
join strategy is forced: Spark broadcasts the station side when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
re-checks that at run time), and falls back to a sort-merge join, with
adaptive skew splitting, when the list outgrows it.  Aggregations that only
need one row per station are done before the join, so only per-station rows
meet the station list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions import observations as obs
from isobar.functions import stations as st


def observation_station_ids(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines long enough to name a station, with their ``station_id``."""
    v = F.col(value)
    return lines.where(obs.has_station(v)).withColumn("station_id", obs.station_id(v))


def join_station_names(observations: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``station_name`` (padding kept) to observations by station id.

    ``observations`` needs ``station_id``; ``stations`` must hold one row per
    id.  The inner join drops lines of unlisted stations; ``how="left"`` keeps
    them with a NULL name.
    """
    return observations.join(stations.select("station_id", "station_name"), "station_id", how)


def lookup_station_names(station_ids: DataFrame, stations: DataFrame) -> DataFrame:
    """Display name per distinct station id, falling back to the id."""
    ids = station_ids.select("station_id").distinct()
    named = ids.join(stations.select("station_id", "station_name"), "station_id", "left")
    return named.select("station_id", st.display_name("station_name", "station_id").alias("station_name"))


def stations_without_entry(line_counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows of ``line_counts`` whose station id has no station line."""
    return line_counts.join(stations.select("station_id"), "station_id", "left_anti")


def union_tagged_sources(stations: DataFrame, observations: DataFrame) -> DataFrame:
    """Bag union keyed by station id: tag '0' for station rows, '1' for lines.

    Station rows carry their padded name as payload, observation rows the
    whole line.  Duplicates are kept.
    """
    tagged_stations = stations.select("station_id", F.lit("0").alias("tag"), F.col("station_name").alias("payload"))
    tagged_lines = observations.select("station_id", F.lit("1").alias("tag"), F.col("value").alias("payload"))
    return tagged_stations.unionByName(tagged_lines)
