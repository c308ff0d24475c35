"""Every folder-level job runs on the smallest tables."""

import inspect

import pytest

from strata.plans import queries, runs


def _entry_points():
    out = []
    for module in (queries, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and name not in ("lake_star", "detail_star"):
                out.append((module.__name__.rsplit(".", 1)[-1], name))
    return out


ENTRY_POINTS = _entry_points()


def test_there_are_many_entry_points():
    assert len(ENTRY_POINTS) >= 60


@pytest.mark.parametrize("module,name", ENTRY_POINTS)
def test_entry_point_runs(spark, data_dir, module, name):
    fn = getattr(queries if module == "queries" else runs, name)
    folder = f"{data_dir}/sf0.001"
    if name == "raw_to_answers":
        # The tables hold junk dates, and this job must refuse them.
        with pytest.raises(ValueError):
            fn(spark, folder)
        return
    df = fn(spark, folder)
    df.collect()
    assert df.columns
