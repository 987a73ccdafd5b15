from datetime import timedelta

from tallyway.weather import matching, parsing
from tests.rows import (
    EIGHT_AM,
    InMemoryInputs,
    to_multiset,
    count,
    to_epoch_seconds,
    report,
)


def lines(spark, *values):
    return InMemoryInputs(spark, lines=values).weather_lines()


def test_report_fields_are_parsed_by_position(spark):
    reports_df = parsing.parse_reports(
        lines(
            spark,
            report(description=" Fog\t: thick"),
            "a b c d  f 15/06/2021 h 08:00 :",
        )
    )
    assert to_multiset(reports_df) == {
        ("Z1", to_epoch_seconds(EIGHT_AM), "Fog\t"): 1,
        ("", to_epoch_seconds(EIGHT_AM), ""): 1,
    }


def test_malformed_lines_are_rejected_with_first_failure_reason(spark):
    # Synthetic lines, deliberately malformed for this test.
    reason_by_line = {
        "": "too_short",
        report().replace(" in ", "  in "): "bad_date",
        report().replace("15/06", "31/06"): "bad_date",
        report().replace("08:00", "8:00"): "bad_time",
        report().replace("gave:", "gave"): "no_description",
    }
    rejected_df = parsing.get_rejected_lines(
        lines(spark, report(), *reason_by_line, *reason_by_line)
    )
    assert to_multiset(rejected_df) == {
        (line, reason, 2): 1 for line, reason in reason_by_line.items()
    }


def test_dimension_descriptions_use_last_colon_delimited_field(spark):
    lines_df = lines(spark, "a: b:\tHail ::", ":::", "no colon", "x:\u00a0Fog")
    descriptions_df = parsing.get_distinct_descriptions(lines_df)
    assert sorted(to_multiset(descriptions_df)) == [
        ("",),
        ("Hail",),
        ("no colon",),
        ("\u00a0Fog",),
    ]


def test_late_reports_update_stored_matches_idempotently(spark, database):
    def make_reports_df(*values):
        return parsing.parse_reports(lines(spark, *values))

    hour = timedelta(hours=1)
    counts_df = InMemoryInputs(
        spark, [count(code) for code in ("Z1", "Z1", "Z2", "Z3")]
    ).counts()
    initial_lines = [report(EIGHT_AM + hour, "Rain", code) for code in ("Z1", "Z2")]
    late_df = make_reports_df(
        initial_lines[1], report(EIGHT_AM - hour, "Snow"), report(EIGHT_AM, "Fog", "Z3")
    )
    matches_table = database.table(matching.WEATHER_MATCHES)
    matching.store_matches(matches_table, counts_df, make_reports_df(*initial_lines))

    changed_df = matching.rematch_late_reports(matches_table, late_df)

    assert to_multiset(
        changed_df, "count_rows", "old_description", "new_description"
    ) == {
        (2, "Rain", "Snow"): 1,
        (1, None, "Fog"): 1,
    }
    assert to_multiset(matches_table.read(), "description") == {
        ("Snow",): 1,
        ("Rain",): 1,
        ("Fog",): 1,
    }
    assert matching.rematch_late_reports(matches_table, late_df).isEmpty()
