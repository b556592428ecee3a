"""Tests that the generated advisory text is consistent with the tabular jobs."""

from collections import Counter

from tests.support import run_sql
from tilth.functions.rules import PLAUSIBILITY_RULES, WARNING_RULES
from tilth.plans import advice, advice_sql


def query_by_request_id(data_dir, sql):
    return {row["request_id"]: row for row in run_sql(data_dir, sql).to_pylist()}


def count_rows_per_request(data_dir, sql):
    return Counter(run_sql(data_dir, sql)["request_id"].to_pylist())


def test_every_request_gets_a_complete_advisory_report(spark, odd):
    reports = advice.farmer_advisory_report(spark, odd).collect()
    recommendations = query_by_request_id(odd, advice_sql.HYBRID_RECOMMENDATIONS)
    warning_codes = query_by_request_id(odd, advice_sql.REQUEST_WARNINGS)
    scenario_counts = count_rows_per_request(odd, advice_sql.CLIMATE_SCENARIOS)
    exclusion_counts = count_rows_per_request(odd, advice_sql.EXCLUDED_CROPS)
    unusual_counts = count_rows_per_request(odd, advice_sql.UNUSUAL_READINGS)
    assert sorted(report.request_id for report in reports) == sorted(recommendations)
    for report in reports:
        request_id, recommendation = (
            report.request_id,
            recommendations[report.request_id],
        )
        assert report.recommended_crop == recommendation[
            "recommended_crop"
        ] and report.unusual == (request_id in unusual_counts)
        if (
            recommendation["method"] != "hybrid"
            and recommendation["confidence"] is not None
        ):
            assert report.confidence == recommendation["confidence"] * (
                0.7 if report.unusual else 1
            )
        expected = [
            PLAUSIBILITY_RULES[code].message
            for code in warning_codes[request_id]["implausible"]
        ]
        expected += [
            WARNING_RULES[code].message
            for code in warning_codes[request_id]["warnings"]
        ]
        assert (
            report.warnings[: len(expected)] == expected
            and len(report.warnings) == len(expected) + unusual_counts[request_id]
        )
        assert (len(report.climate_advice), len(report.ruled_out)) == (
            scenario_counts[request_id],
            exclusion_counts[request_id],
        )
        sections = [
            report.summary,
            *report.explanations,
            *report.warnings,
            *report.cost_plan,
            report.regional_caveat,
        ]
        assert (
            all(section in report.sheet for section in sections)
            and "null" not in report.sheet
        )
    assert len({report.regional_caveat for report in reports}) == 3
    assert any(
        report.crop_facts and report.cost_plan and len(report.explanations) == 7
        for report in reports
    )


def test_saved_recommendations_explain_each_method_and_exclusion(spark, odd, out):
    advice.hybrid_recommendations(spark, odd, out)
    saved_rows = spark.read.parquet(f"{out}/recommendations").collect()
    assert {row.method for row in saved_rows} == {
        "svm_only",
        "hybrid",
        "constrained",
        "error",
    }
    assert any(row.recommended_crop is None for row in saved_rows)
    for row in saved_rows:
        if row.recommended_crop is None:
            assert row.excluded and all(exclusion.reasons for exclusion in row.excluded)
        elif row.method != "error":
            assert row.recommended_crop in row.explanation
            assert ("farmers like you" in row.explanation) == (row.method == "hybrid")
