import pytest

from boundqa.plans import manifest as M
from boundqa.plans import links as L
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

SETS = ["odd", "sf0.01"]

JOBS = {
    "manifest_load": (M.manifest_load, M.MANIFEST_LOAD_SQL),
    "expected_path": (M.expected_path, M.EXPECTED_PATH_SQL),
    "manifest_check": (M.manifest_check, M.MANIFEST_CHECK_SQL),
    "manifest_findings": (M.manifest_findings, M.MANIFEST_FINDINGS_SQL),
    "manifest_summary": (M.manifest_summary, M.MANIFEST_SUMMARY_SQL),
    "release_rule_counts": (M.release_rule_counts, M.RELEASE_RULE_COUNTS_SQL),
    "country_codes": (M.country_codes, M.COUNTRY_CODES_SQL),
    "release_listing": (M.release_listing, M.RELEASE_LISTING_SQL),
    "select_files": (M.select_files, M.SELECT_FILES_SQL),
    "select_workbooks": (M.select_workbooks, M.SELECT_WORKBOOKS_SQL),
    "url_status": (L.url_status, L.URL_STATUS_QUERY_SQL),
    "urls_to_probe": (L.urls_to_probe, L.URLS_TO_PROBE_SQL),
    "link_health_by_host": (L.link_health_by_host, L.LINK_HEALTH_BY_HOST_SQL),
}
for _name, _sql in M.RULE_CHECK_SQL.items():
    JOBS[_name] = (getattr(M, _name), _sql)


@pytest.mark.parametrize("which", SETS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_oracle_sql(spark, which, name):
    root = data_dir(which)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, root), duck(root), sql)


def test_manifest_rules_stay_in_the_jvm(spark):
    plan = M.manifest_check(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def _analytics():
    from boundqa.plans import analytics as A
    return {
        "country_coverage": (A.country_coverage, A.COUNTRY_COVERAGE_SQL),
        "license_usage": (A.license_usage, A.LICENSE_USAGE_SQL),
        "release_fail_trend": (A.release_fail_trend, A.RELEASE_FAIL_TREND_SQL),
        "workbook_versions": (A.workbook_versions, A.WORKBOOK_VERSIONS_SQL),
        "release_gate": (A.release_gate, A.RELEASE_GATE_SQL),
    }


@pytest.mark.parametrize("which", SETS)
@pytest.mark.parametrize("name", sorted(_analytics()))
def test_analytics_match_oracle_sql(spark, which, name):
    root = data_dir(which)
    job, sql = _analytics()[name]
    assert_same_rows(job(spark, root), duck(root), sql)
