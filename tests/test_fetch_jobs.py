"""Request-log jobs against their reference SQL."""

from __future__ import annotations

import pytest

from medalgrid.plans import fetches
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["fetch_retry_list", "fetch_stats_by_host_day"])
@pytest.mark.parametrize("which", ["odd", "sf001", "sf01"])
def test_job_matches_sql(spark, request, which, name):
    t = request.getfixturevalue(which)
    assert_same(getattr(fetches, name)(spark, t), t, getattr(fetches, name.upper() + "_SQL"))
