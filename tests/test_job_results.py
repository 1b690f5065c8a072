"""Compare every job that has an exact result with its reference SQL or brute-force implementation."""

from functools import partial

import pytest

from fieldops.jobs import discover_jobs, get_reference_sql
from tests.brute_force import REFERENCE_IMPLEMENTATIONS, assert_matches_reference
from tests.support import write_tables

JOBS = discover_jobs()
EXACT_MATCH_JOBS = [
    name
    for name, job in JOBS.items()
    if get_reference_sql(job) or name in REFERENCE_IMPLEMENTATIONS
]


def check(spark, name: str, location: str) -> None:
    assert_matches_reference(JOBS[name], JOBS[name](spark, location), location)


@pytest.mark.parametrize("name", EXACT_MATCH_JOBS)
class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, side_by_side, sample):
        return side_by_side(partial(check, location=sample))

    def test_matches_reference(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize("name", EXACT_MATCH_JOBS)
class TestOnMessySkewedTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, side_by_side, messy):
        return side_by_side(partial(check, location=messy), large=True)

    def test_matches_reference(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize("name", EXACT_MATCH_JOBS)
class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, side_by_side, tmp_path_factory):
        empty_location = write_tables(tmp_path_factory.mktemp("empty"))
        return side_by_side(partial(check, location=empty_location))

    def test_matches_reference(self, checks, name):
        checks[name].result()
