"""Parsing, validation and classification of observation lines."""

import datetime

import pytest
from pyspark.sql import functions as F

from isobar.functions import observations as obs
from isobar.operators import metrics, records
from lines import BASE_LINE, observation_frame, with_reading, with_year


def parsed_rows(spark, values):
    df = records.classify_observations(records.parse_observations(observation_frame(spark, values)))
    return df.select("value", "station_id", "year", "temperature", "quality", "status").collect()


def test_valid_record_yields_year_and_reading(spark):
    valid = records.filter_valid(records.parse_observations(observation_frame(spark, [BASE_LINE])))
    assert [(r.year, r.temperature) for r in valid.collect()] == [(1950, -11)]


def test_missing_reading_yields_nothing(spark):
    lines = observation_frame(spark, [with_reading("+99991")])
    assert records.filter_valid(records.parse_observations(lines)).count() == 0


def test_yearly_maximum_takes_largest_reading(spark):
    lines = observation_frame(spark, [with_reading("+00101"), with_reading("+00051")])
    result = metrics.max_temperature_by_year(records.filter_valid(records.parse_observations(lines)))
    assert [tuple(r) for r in result.collect()] == [(1950, 10)]


EDGE_CASES = [
    ("-00111", -11, "VALID"),
    ("+99991", 9999, "MISSING"),
    ("+99992", 9999, "MISSING"),
    ("+00222", 22, "BAD_QUALITY"),
    ("+02001", 200, "VALID"),
    ("+02011", 201, "VALID"),
    ("-99991", -9999, "VALID"),
    ("-00001", 0, "VALID"),
    ("000111", None, "MALFORMED"),
    ("X00001", None, "MALFORMED"),
    ("+0A111", None, "MALFORMED"),
    ("+ 0111", None, "MALFORMED"),
    ("+００１1", None, "MALFORMED"),
]


@pytest.mark.parametrize("field,temperature,status", EDGE_CASES)
def test_reading_edge_cases(spark, field, temperature, status):
    (row,) = parsed_rows(spark, [with_reading(field)])
    assert (row.temperature, row.status) == (temperature, status)


def test_line_lengths(spark):
    rows = parsed_rows(spark, [BASE_LINE[:93], BASE_LINE[:92], "", BASE_LINE[:10]])
    assert [(r.temperature, r.status, r.quality) for r in rows] == [
        (-11, "VALID", "1"),
        (None, "MALFORMED", ""),
        (None, "MALFORMED", ""),
        (None, "MALFORMED", ""),
    ]
    assert [r.station_id for r in rows] == ["011990-99999", "011990-99999", "-", "011990-"]


def test_bad_year_is_malformed_even_with_good_reading(spark):
    (row,) = parsed_rows(spark, [with_year("19X0")])
    assert (row.year, row.temperature, row.status) == (None, -11, "MALFORMED")


def test_raw_line_validity_matches_field_rule(spark):
    values = [with_reading(f) for f, _, _ in EDGE_CASES] + [with_year("19X0"), BASE_LINE[:92], "", BASE_LINE + "é"]
    df = records.parse_observations(observation_frame(spark, values))
    checked = df.select(obs.is_valid().alias("fields"), obs.is_valid_line().alias("line")).collect()
    assert all(r.fields == r.line for r in checked)


def test_repeated_rows_are_all_kept(spark):
    lines = observation_frame(spark, [BASE_LINE, BASE_LINE, BASE_LINE])
    assert records.filter_valid(records.parse_observations(lines)).count() == 3


def test_strict_mode_fails_on_bad_line(spark):
    lines = observation_frame(spark, [BASE_LINE, with_reading("+0A111")])
    with pytest.raises(Exception, match="malformed observation line"):
        records.parse_observations(lines, strict=True).collect()


def test_lenient_sign_rule(spark):
    values = [with_reading("000111"), with_reading("+00111"), with_reading("-00111"), with_reading("X00001"), with_reading("+-0011")]
    rows = records.parse_lenient(observation_frame(spark, values)).select("temperature", "valid").collect()
    assert [(r.temperature, r.valid) for r in rows] == [(11, True), (11, True), (-11, True), (None, False), (-1, True)]


def test_observation_time(spark):
    values = [
        BASE_LINE,
        with_year("2020", BASE_LINE[:19] + "0230" + BASE_LINE[23:]),
        BASE_LINE[:19] + "1301" + BASE_LINE[23:],
        BASE_LINE[:23] + "2400" + BASE_LINE[27:],
        BASE_LINE[:20],
    ]
    rows = records.with_observation_time(observation_frame(spark, values)).select("observed_at").collect()
    assert [r.observed_at for r in rows] == [datetime.datetime(1950, 5, 15, 18, 0), None, None, None, None]


def test_quarantine_reasons_and_completeness(spark):
    values = [BASE_LINE, BASE_LINE[:50], with_year("19X0"), with_reading("+0A111"), with_reading("+99991")]
    parsed = records.parse_observations(observation_frame(spark, values))
    clean, quarantine = records.split_malformed(parsed)
    assert [r.reason for r in quarantine.orderBy("line_offset").collect()] == ["short_line", "bad_year", "bad_temperature"]
    assert clean.count() + quarantine.count() == len(values)


def test_status_counts_sum_to_rows(spark):
    values = [with_reading(f) for f, _, _ in EDGE_CASES] * 2
    classified = records.classify_observations(records.parse_observations(observation_frame(spark, values)))
    counts = {r.status: r.line_count for r in metrics.status_counts(classified).collect()}
    assert sum(counts.values()) == len(values)
    assert counts == {"VALID": 10, "MISSING": 4, "BAD_QUALITY": 2, "MALFORMED": 10}


def test_counters_and_missing_percentage(spark):
    values = [BASE_LINE, with_reading("+99992"), with_reading("X00001"), BASE_LINE[:40]]
    parsed = records.parse_observations(observation_frame(spark, values))
    (row,) = metrics.record_counters(parsed).collect()
    assert tuple(row) == (4, 1, 2)
    (pct,) = metrics.missing_percentage(parsed).collect()
    assert pct.missing_percentage == pytest.approx(25.0)


def test_empty_input_counters(spark):
    parsed = records.parse_observations(observation_frame(spark, []))
    assert tuple(metrics.record_counters(parsed).collect()[0]) == (0, 0, 0)
    assert metrics.missing_percentage(parsed).collect()[0].missing_percentage is None


def test_summary_gives_same_counters_and_maximum(spark):
    values = [with_reading(f) for f, _, _ in EDGE_CASES] + [with_year("1951"), BASE_LINE[:30]]
    parsed = records.parse_observations(observation_frame(spark, values))
    summary = metrics.yearly_quality_summary(parsed)
    counters = {(r.counter_group, r.counter_name): r.value for r in metrics.counters_from_summary(summary).collect()}
    assert counters[("TaskCounter", "MAP_INPUT_RECORDS")] == len(values)
    assert counters[("Temperature", "MISSING")] == 2
    assert counters[("Temperature", "MALFORMED")] == 6
    assert counters[("TemperatureQuality", "")] == 1
    direct = metrics.max_temperature_by_year(records.filter_valid(parsed)).collect()
    assert sorted(map(tuple, metrics.yearly_max_from_summary(summary).collect())) == sorted(map(tuple, direct))


def test_suspect_flag_keeps_rows(spark):
    values = [with_reading("+02001"), with_reading("+02011"), BASE_LINE]
    valid = records.filter_valid(records.parse_observations(observation_frame(spark, values)))
    flagged = records.flag_suspect_readings(valid).select("temperature", "suspect").collect()
    assert [(r.temperature, r.suspect) for r in flagged] == [(200, False), (201, True), (-11, False)]
    (row,) = metrics.max_and_suspects_by_year(valid).collect()
    assert (row.max_temperature, row.suspect_count) == (201, 1)


def test_parse_has_no_python_step(spark):
    df = records.filter_valid(records.parse_observations(observation_frame(spark, [BASE_LINE])))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_counts_are_partial_aggregates(spark):
    valid = records.filter_valid(records.parse_observations(observation_frame(spark, [BASE_LINE])))
    plan = metrics.max_temperature_by_year(valid)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_with_observation_time_column_type(spark):
    df = records.with_observation_time(observation_frame(spark, [BASE_LINE]))
    assert dict(df.dtypes)["observed_at"] == "timestamp_ntz"
    assert df.where(F.col("observed_at").isNotNull()).count() == 1


def test_raw_line_validity_matches_lenient_rule(spark):
    fields = ["000111", "+00111", "-00111", "X00001", "+-0011", "+99991", "099991", "-99991", "+9999 ", "+ 0011", "0-0011", "+00112", "19999" + "1"]
    values = [with_reading(f) for f in fields] + [BASE_LINE[:92], with_year("19X0")]
    df = records.parse_lenient(observation_frame(spark, values))
    checked = df.select("value", "valid", obs.is_valid_line_lenient().alias("line")).collect()
    assert [r.valid for r in checked] == [r.line for r in checked]


def test_keying_by_temperature_has_no_shuffle(spark):
    keyed = records.key_by_temperature(records.filter_valid(records.parse_observations(observation_frame(spark, [BASE_LINE]))))
    keyed.collect()
    assert "Exchange" not in keyed._jdf.queryExecution().executedPlan().toString()


def test_allow_unsigned_switch(spark):
    lines = observation_frame(spark, [with_reading("000111"), BASE_LINE])
    default = [r.temperature for r in records.parse_observations(lines).collect()]
    lenient = [r.temperature for r in records.parse_observations(lines, allow_unsigned=True).collect()]
    assert default == [None, -11] and lenient == [11, -11]


def test_raw_line_well_formed_matches_field_rule(spark):
    values = [with_reading(f) for f, _, _ in EDGE_CASES] + [with_year("19X0"), BASE_LINE[:92], BASE_LINE[:93], "", BASE_LINE[:10]]
    df = records.parse_observations(observation_frame(spark, values))
    checked = df.select((~obs.is_malformed()).alias("fields"), obs.is_well_formed_line().alias("line")).collect()
    assert [r.fields for r in checked] == [r.line for r in checked]
