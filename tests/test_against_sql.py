"""Every job with a SQL statement of its result matches it in DuckDB, on the odd table copy and at sf0.01."""

import os

import pytest

from helpers import assert_frames_match, duck
from kosha.plans import companies, funds, investors, quality

MODULES = [funds, investors, quality, companies]


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            sql = getattr(mod, name.upper() + "_SQL", None)
            fn = getattr(mod, name, None)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                out.append((name, fn, sql))
    return sorted(out, key=lambda x: x[0])


PAIRS = _pairs()
DATASETS = ["odd", "sf0.01"]


def test_pairs_found():
    assert len(PAIRS) >= 80


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, data_dir, dataset, name, fn, sql):
    root = os.path.join(data_dir, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    got = fn(spark, root).toPandas()
    want = duck(root).execute(sql).df()
    assert_frames_match(got, want)
