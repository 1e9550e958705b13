import pytest

from tidewater.plans import assessments as asm
from oracle import assert_same

CASES = [
    (asm.load_assessment_results, asm.LOAD_ASSESSMENT_RESULTS_SQL),
    (asm.unmatched_result_rows, asm.UNMATCHED_RESULT_ROWS_SQL),
    (asm.status_source_names, asm.STATUS_SOURCE_NAMES_SQL),
    (asm.load_current_status, asm.LOAD_CURRENT_STATUS_SQL),
    (asm.unmatched_status_names, asm.UNMATCHED_STATUS_NAMES_SQL),
    (asm.status_label_audit, asm.STATUS_LABEL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)
