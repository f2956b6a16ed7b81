"""Every job with a plain-SQL statement of its result gives the same rows as that SQL.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from gridcast.plans import (
    quality_jobs,
)

from .conftest import assert_same_rows, data_root, duck


_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = duck(folder)
    return _cons[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_quality_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(quality_jobs.history_quality(spark, d), _con(d), quality_jobs.HISTORY_QUALITY_SQL)
