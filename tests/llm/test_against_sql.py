"""Compare corpus jobs with their reference SQL queries on the sample tables."""

import pytest

from modelyard.llm import decontamination, exact_duplicates, repeats, urls
from tests.tables import assert_matches_sql

JOBS = {
    urls.page_url_verdicts: urls.PAGE_URL_VERDICTS_SQL,
    exact_duplicates.exact_duplicate_groups: exact_duplicates.EXACT_DUPLICATE_GROUPS_SQL,
    repeats.repeated_word_removal: repeats.REPEATED_WORD_REMOVAL_SQL,
    decontamination.benchmark_contamination: decontamination.BENCHMARK_CONTAMINATION_SQL,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, JOBS[job])
