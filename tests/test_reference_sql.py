"""Every job that has a reference SQL statement returns exactly its rows.

Checked on the sf0.01 sample and on the odd sample, which carries NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from staymart import jobs
from staymart.plans import sql as reference_sql
from tests.compare import diff, duck
from tests.conftest import data_root

ORDERED = {"top_neighbourhoods", "listing_extract"}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, sample, name):
    folder = os.path.join(data_root(), sample)
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    con = duck(folder)
    want = con.execute(reference_sql.statement(name)).fetchall()
    cols = [d[0] for d in con.description]
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    problem = diff(got, want, ordered=name in ORDERED)
    assert not problem, problem
