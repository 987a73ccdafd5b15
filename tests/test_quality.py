from datetime import date, datetime, timedelta

from tallyway.quality import repairs, sampling, schedule, validation
from tallyway.quality.duplicates import deduplicate_observations
from tests.rows import DAY, InMemoryInputs, to_multiset, count


def test_invalid_rows_are_quarantined_intact_with_all_failed_rules(spark, database):
    invalid_row = count("Z9", hour=24, lgvs=-1)
    inputs = InMemoryInputs(
        spark, [count(), count(), count(all_hgvs=None), invalid_row]
    )

    clean_table, quarantine_table = validation.validate(
        database, inputs.counts(), inputs.authorities()
    )

    assert to_multiset(clean_table.read(), "all_hgvs") == {(51,): 2, (None,): 1}
    failed_rules = ["bad_hour", "negative_count", "motor_total", "unknown_authority"]
    assert [row.asDict() for row in quarantine_table.read().collect()] == [
        invalid_row | {"rules": failed_rules}
    ]


def test_deduplication_keeps_largest_most_complete_row_on_every_pass(spark):
    preferred_row = count(all_motor_vehicles=70, road_name="X2")
    rows = [count()] * 2 + [
        preferred_row | {"road_name": None},
        preferred_row,
        count(all_motor_vehicles=None),
    ]
    deduplicated_df = deduplicate_observations(InMemoryInputs(spark, rows).counts())
    assert to_multiset(deduplicated_df) == {(*preferred_row.values(), 5, 4): 1}
    assert to_multiset(deduplicate_observations(deduplicated_df)) == {
        (*preferred_row.values(), 1, 1): 1
    }


def test_repairs_fix_malformed_row_and_are_idempotent(spark):
    malformed_row = count(
        "z1 ",
        road_type="MAJOR",
        road_name="X1 ",
        count_date=DAY - timedelta(minutes=1),
        hour=32,
        year=12,
        link_length_km="1,6",
        all_hgvs=-1,
    )
    repaired_df = repairs.standardise(InMemoryInputs(spark, [malformed_row]).counts())
    applied_repairs = "codes,names,time,year,lengths,negative_counts,totals"
    assert to_multiset(repaired_df) == {(*count().values(), applied_repairs): 1}
    assert to_multiset(repairs.standardise(repaired_df)) == {
        (*count().values(), None): 1
    }


def test_audit_sample_depends_only_on_seed(spark):
    rows = [count(count_point_id=point_id) for point_id in range(300)]

    def sample_point_ids(input_rows, seed):
        sample_df = sampling.draw_audit_sample(
            InMemoryInputs(spark, input_rows).counts(), seed=seed
        )
        return to_multiset(sample_df, "count_point_id")

    assert (
        sample_point_ids(rows, 1)
        == sample_point_ids(rows[::-1] + rows[:50] * 5, 1)
        != sample_point_ids(rows, 2)
    )


def test_major_roads_are_due_sooner(spark):
    rows = [count(), count(count_point_id=2, road_type="Minor")]
    rows += [count(count_date=datetime(2022, 6, 1), all_motor_vehicles=-1)]
    overdue_df = schedule.find_overdue_points(
        InMemoryInputs(spark, rows).counts(), today=date(2022, 6, 25)
    )
    assert to_multiset(overdue_df) == {
        (1, True, DAY.date(), 65.0, date(2022, 6, 15), 10): 1
    }


def test_outlier_date_does_not_shift_inferred_reference_date(spark):
    rows = [count(count_point_id=point_id) for point_id in range(20)]
    rows += [
        count(count_point_id=year, count_date=datetime(year, 12, 1))
        for year in (2020, 2032)
    ]
    overdue_df = schedule.find_overdue_points(InMemoryInputs(spark, rows).counts())
    assert to_multiset(overdue_df, "count_point_id", "days_overdue") == {(2020, 30): 1}


def test_road_numbers_are_uppercased_and_free_text_case_is_preserved(spark):
    road_names = [("x1 ", "p474", "old mill"), ("unnumbered", "UNNUMBERED", "p4 west")]
    rows = [count(**dict(zip(repairs.ROAD_NAMES, names))) for names in road_names]
    assert to_multiset(
        repairs.standardise(InMemoryInputs(spark, rows).counts()), *repairs.ROAD_NAMES
    ) == {
        ("X1", "P474", "old mill"): 1,
        ("Unnumbered", "Unnumbered", "p4 west"): 1,
    }


def test_audit_sample_represents_each_year_proportionally(spark):
    surveys_by_year = {2018: 600, 2019: 1800, 2023: 3600}
    rows = [
        count(
            f"Z{point_id % 3}", count_point_id=point_id, count_date=datetime(year, 5, 5)
        )
        for year, num_points in surveys_by_year.items()
        for point_id in [*range(num_points)] * (5 if year == 2018 else 1)
    ]
    sampled_years = to_multiset(
        sampling.draw_audit_sample(InMemoryInputs(spark, rows).counts()).selectExpr(
            "year(count_day)"
        )
    )
    assert sampled_years.total() == 600
    assert all(
        abs(sampled_years[year,] / 600 - size / 6000) < 0.08
        for year, size in surveys_by_year.items()
    )
