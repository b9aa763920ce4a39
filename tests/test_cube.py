"""The measure cube against SQL, and against the measures without slicers."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from mercato.plans.cube import MEASURE_CUBE_SQL, SLICERS, measure_cube
from mercato.plans.measures import measure_summary
from mercato.plans.model import Model


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cube(spark, folder, request):
    root = request.getfixturevalue(folder)
    m = Model.from_root(spark, root)
    cube = measure_cube(m)
    assert_same_rows(cube, MEASURE_CUBE_SQL, root)
    whole = cube.where(" and ".join(f"{s} is null" for s in SLICERS)).first()
    summary = measure_summary(m).first()
    for name in set(cube.columns) & set(summary.asDict()):
        assert whole[name] == pytest.approx(summary[name]), name
