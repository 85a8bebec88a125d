"""Jobs on small made-up tables, with the rows they must give written out."""

import pytest
from lines import BASE_LINE, station_line, with_reading, with_station, with_year
from pyspark.sql import functions as F

from isobar import workspace
from isobar.operators import ordering, records
from isobar.plans import deliveries, quality, stations, yearly_max
from isobar.sources import tables

CR_LINES = [BASE_LINE + "a\rb", with_reading("+02501") + "\r"]


@pytest.fixture
def tables_of(spark, out_dir):
    """Writes a folder of input tables from (file, offset, value) rows."""

    def write(observations=(), station_values=(), resent=(), counters=()):
        timed = lambda rows: [(*row, None) for row in rows]
        spark.createDataFrame(timed(observations), tables.OBSERVATION_LINES).write.parquet(f"{out_dir}/observation_lines.parquet")
        spark.createDataFrame(timed(resent), tables.RESENT_LINES).write.parquet(f"{out_dir}/resent_lines.parquet")
        rows = [("stations-1.txt", 100 * i, value) for i, value in enumerate(station_values)]
        spark.createDataFrame(rows, tables.STATION_LINES).write.parquet(f"{out_dir}/station_lines.parquet")
        spark.createDataFrame(list(counters), tables.JOB_COUNTERS).write.parquet(f"{out_dir}/job_counters.parquet")
        return out_dir

    return write


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_reports_of_a_few_lines(spark, tables_of):
    other = with_station("022000", "99999")
    lines = [
        BASE_LINE, with_reading("+02501"), with_reading("+99991"), with_reading("+01002"), "short",
        with_year("1953", other), with_year("1950", with_reading("+02101", other)),
    ]
    folder = tables_of([("a", i, value) for i, value in enumerate(lines)], [station_line("011990", "99999", "OSLO")])
    assert rows(quality.suspect_readings_by_station(spark, folder).select("station_id", "suspect_count").where("suspect_count > 0")) == [("011990-99999", 1), ("022000-99999", 1)]
    assert rows(quality.max_temperature_by_station_year(spark, folder).select("station_id", "year", "max_temperature")) == [
        ("011990-99999", 1950, 250), ("022000-99999", 1950, 210), ("022000-99999", 1953, -11)
    ]
    assert ("022000-99999", 2) in rows(stations.observations_without_station(spark, folder))
    assert rows(yearly_max.max_temperature_by_year_with_suspects(spark, folder)) == [(1950, 250, 2), (1953, -11, 0)]


def test_the_suspects_job_writes_year_and_maximum(spark, tables_of, monkeypatch):
    written = []
    monkeypatch.setattr(yearly_max, "write_yearly_max", lambda result, path, write=yearly_max.write_yearly_max: (written.append(path), write(result, path)))
    yearly_max.max_temperature_by_year_with_suspects(spark, tables_of([("a", 0, BASE_LINE)]))
    assert rows(spark.read.text(written[0])) == [("1950\t-11",)]


def test_unsigned_readings_stay_valid_under_the_earlier_rule(spark):
    lines = spark.createDataFrame([(with_reading("000111"),)], "value string")
    parsed = records.parse_observations(lines, allow_unsigned=True)
    assert [row.temperature for row in records.filter_valid(parsed, allow_unsigned=True).collect()] == [11]
    assert records.filter_valid(parsed).count() == 0


def test_boundaries_of_sorted_input_are_near_its_quartiles(spark):
    ordered = spark.range(0, 40_000, numPartitions=25).select(F.col("id").cast("int").alias("temperature"))
    bounds = [row.temperature for row in ordering.sample_boundaries(ordered, 4).orderBy("boundary_index").collect()]
    assert bounds == pytest.approx([10_000, 20_000, 30_000], abs=1000)


def test_counters_of_a_run_are_found_in_the_job_history(spark, tables_of):
    lines = [BASE_LINE, with_reading("+99991"), with_reading("+99999"), "short"]
    folder = tables_of([("a", i, value) for i, value in enumerate(lines)])
    history = yearly_max.append_job_counters(spark, folder, "job_1")
    assert rows(history.select("job_id", "attempt", "counter_name", "value")) == [
        ("job_1", 1, "", 1), ("job_1", 1, "1", 2), ("job_1", 1, "9", 1), ("job_1", 1, "MALFORMED", 1), ("job_1", 1, "MAP_INPUT_RECORDS", 4), ("job_1", 1, "MISSING", 2)
    ]
    later = workspace.new_output_dir(spark, "history")
    history.write.parquet(f"{later}/job_counters.parquet")
    assert [row.missing_percentage for row in quality.missing_percentage_for_jobs(spark, later).collect()] == [50.0]


def test_files_delivered_again(spark, tables_of):
    a, b, c = BASE_LINE, with_reading("+02501"), with_reading("+01001")
    folder = tables_of([("f", 0, a), ("f", 9, b), ("f", 9, b), ("g", 0, c)], resent=[("f.resent", 0, a), ("f.resent", 9, c), ("f.resent", 18, c)])
    assert rows(deliveries.resent_file_differences(spark, folder)) == sorted([("f.resent", "f", b, "removed", 1), ("f.resent", "f", c, "added", 2)], key=str)
    applied = deliveries.apply_resent_files(spark, folder)
    expected = [("f.resent", 0, a, None), ("f.resent", 9, c, None), ("f.resent", 18, c, None), ("g", 0, c, None)]
    assert rows(applied) == sorted(expected, key=str)
    again = deliveries.apply_deliveries(spark, applied, tables.resent_lines(spark, folder), f"{folder}/again")
    assert rows(again) == rows(applied)
    assert rows(deliveries.restate_yearly_max(spark, folder)) == [(1950, 100, 250)]
