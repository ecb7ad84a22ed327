"""Report and feed jobs against their plain-SQL statements, over the sf0.01 and odd tables."""

import pytest

from mailyard.plans import mailbox, reporting
from mailyard.plans import sql as statements

from .helpers import assert_same, duck, duck_rows, spark_rows

REPORT_JOBS = [n for n in statements.names() if hasattr(reporting, n)]
FEED_JOBS = [n for n in statements.names() if hasattr(mailbox, n)]


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(base):
    return duck(base)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_matches_sql(spark, base, con, name):
    got = spark_rows(getattr(reporting, name)(spark, base))
    want = duck_rows(con, statements.statement(name))
    assert_same(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_matches_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    got = spark_rows(getattr(mailbox, name)(spark, base))
    want = duck_rows(duck(base), statements.statement(name))
    assert_same(got, want)
