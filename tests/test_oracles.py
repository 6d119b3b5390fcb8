"""Every named query that has SQL of its result must agree with DuckDB at sf0.01 and on odd rows.

A query function ``name`` in a ``tallyframe.plans`` module has its SQL in the
constant ``NAME_SQL`` of the same module.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import tallyframe.plans
from tests.oracle import assert_same, duck


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tallyframe.plans.__path__):
        mod = importlib.import_module(f"tallyframe.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                fname = attr[:-4].lower()
                if hasattr(mod, fname):
                    out.append(pytest.param(mod, fname, attr, id=f"{info.name}.{fname}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,fname,sql_name", _pairs())
def test_matches_sql(spark, mod, fname, sql_name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(mod, fname)(spark, data_dir)
    con = duck(data_dir)
    assert_same(df, con, getattr(mod, sql_name))
