"""Trends, spells, screening, estimates and neighbours on small made-up tables."""

import datetime
import itertools
import math
import os
import re

import pytest
from lines import BASE_LINE, with_reading, with_station

from isobar.operators import records
from isobar.plans import daily, screening
from isobar.sources import tables


def at(date: str, reading: str, line: str = BASE_LINE) -> str:
    line = with_reading(reading, line)
    return line[:15] + date + line[23:]


def valid(spark, lines):
    return records.filter_valid(records.parse_observations(spark.createDataFrame([(line,) for line in lines], "value string")))


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_screening_names_each_failed_check_once(spark):
    usual = [at("20000101", f"+01{i:02}1") + f"{i}" for i in range(20)]
    low_dew = BASE_LINE[:93] + "+01001" + BASE_LINE[99:]
    odd = [at("20010101", "+05801"), at("20010601", "+00501", low_dew), at("20010601", "+01001", low_dew)]
    found = screening.screen(valid(spark, usual + odd + odd)).select("value", "failed_check")
    assert rows(found) == sorted([(odd[0], "record"), (odd[0], "outlier"), (odd[1], "dew_point")], key=str)


def test_estimates_use_no_reading_of_their_own_line_or_of_held_out_lines(spark):
    def estimated(held_out, dew="+9999"):
        lines = [at("20000105", held_out), at("20000115", held_out), at("20000101", "+99999"), at("20000102", "+01001"), "short", at("20000103", "+01201")]
        lines = [line[:93] + dew + line[98:] for line in lines] + [at("20000701", "+99999", with_station("999000", "00000")[:28] + "junk  " + BASE_LINE[34:])]
        return {row.value[4:23]: row.estimate for row in screening.estimates(spark.createDataFrame([(v,) for v in lines], "value string")).collect()}

    first = estimated("+01501")
    assert len(first) == 4 and set(first.values()) == {110.0}
    assert estimated("-05001", "+0100") == first
    only_missing = spark.createDataFrame([(at("20000101", "+99999"),)] * 2, "value string")
    assert [tuple(row)[2:] for row in screening.estimates(only_missing).collect()] == [(False, None, 0.0)]


PLACES = [("A", 0, 179.9), ("B", 0, -179.9), ("C", 89.9, 0), ("D", 89.9, 180), ("E", -90, 12), ("F", 48, 11), ("G", 48, 11), ("H", 52, 13), ("I", 0, 0)]


def test_daily_table_counts_each_element_where_it_was_measured(spark, out_dir):
    rest = lambda dew, pressure, line: line[:93] + dew + pressure + line[105:]
    lines = [rest("+00201", "101001", at("20000101", "+01001")), rest("+00401", "999999", at("20000101", "+99999")), at("20000102", "+99999"), "short"]
    frame = spark.createDataFrame([("f", 200 * i, line, None) for i, line in enumerate(lines)], tables.OBSERVATION_LINES)
    day = ("011990-99999", datetime.date(2000, 1, 1), 1, 100.0, 100, 100, 30.0, 10100.0, 26.0, 2000)
    assert rows(daily.write_summaries(spark, frame, out_dir)) == [day]
    assert rows(daily.write_summaries(spark, frame.union(frame), out_dir)) == [day]
