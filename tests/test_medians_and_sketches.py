"""The exact median and the approximations, against brute force."""

from __future__ import annotations

import math
import random

import pandas as pd

from mercato.operators.median import exact_medians
from mercato.plans import exploration
from mercato.plans.model import Model

from conftest import duck


def _brute_medians(rows):
    df = pd.DataFrame(rows, columns=["k", "a", "b"])
    out = {}
    for k, g in df.groupby("k", dropna=True):
        out[k] = (g["a"].median(skipna=True), g["b"].median(skipna=True))
    return out


def _same(x, y):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return y is None or (isinstance(y, float) and math.isnan(y))
    return y is not None and abs(x - y) < 1e-9


def test_exact_medians_equal_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for k, n in [("hot", 2001), ("even", 400), ("dups", 300), ("one", 1)]:
        for _ in range(n):
            a = float(rnd.randint(0, 50)) if k == "dups" else rnd.uniform(-30, -1)
            rows.append((k, a, rnd.uniform(-60, -40)))
    rows += [("nulls", None, None), ("nulls", None, None), (None, 1.0, 2.0), ("half", None, 3.0), ("half", 4.0, None)]
    df = spark.createDataFrame(rows, "k string, a double, b double")
    expected = _brute_medians(rows)
    for accuracy in (30, 1000, 20_000):  # from wide bounds to none that matter
        got = {r["k"]: (r["a"], r["b"]) for r in exact_medians(df.repartition(7), "k", ["a", "b"], accuracy=accuracy).collect()}
        assert set(got) == set(expected)
        for k, (a, b) in expected.items():
            assert _same(got[k][0], a) and _same(got[k][1], b), (accuracy, k, got[k], (a, b))


def test_approx_medians_within_rank_bound(spark, sf01):
    got = exploration.approx_geolocation_medians(Model.from_root(spark, sf01)).collect()
    con = duck(sf01)
    for column, out in (("geolocation_lat", "latitude"), ("geolocation_lng", "longitude")):
        values = con.execute(
            f"SELECT geolocation_zip_code_prefix, list({column} ORDER BY {column}) FROM geolocation "
            "WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1"
        ).fetchall()
        by_prefix = dict(values)
        assert len(by_prefix) == len(got)
        for r in got:
            vals = by_prefix[r["geolocation_zip_code_prefix"]]
            n = len(vals)
            exact = (vals[(n - 1) // 2] + vals[n // 2]) / 2
            returned = r[out]
            assert returned in vals
            between = sum(1 for v in vals if min(returned, exact) < v < max(returned, exact))
            assert between <= math.ceil(0.01 * n)


def test_approx_state_buyers_within_five_percent(spark, sf01, odd):
    for root in (sf01, odd):
        got = {r["state"]: r for r in exploration.approx_state_buyers(Model.from_root(spark, root)).collect()}
        exact = duck(root).execute(exploration.EXACT_STATE_BUYERS_SQL).fetchall()
        assert len(exact) == len(got)
        for state, orders, buyers in exact:
            row = got[state]
            assert row["orders"] == orders
            if buyers <= 100:
                assert row["approx_buyers"] == buyers
            else:
                assert abs(row["approx_buyers"] - buyers) <= 0.05 * buyers


def test_exact_medians_match_sql_on_odd_rows(spark, odd):
    got = {r[0]: (r[1], r[2]) for r in Model.from_root(spark, odd).dim_geolocation.collect()}
    ref = {r[0]: (r[1], r[2]) for r in duck(odd).execute(exploration.EXACT_GEOLOCATION_MEDIANS_SQL).fetchall()}
    assert set(got) == set(ref)
    for k, (a, b) in ref.items():
        assert _same(got[k][0], a) and _same(got[k][1], b)


def test_hot_path_on_real_rows_matches_sql(spark, sf01):
    geo = spark.read.parquet(f"{sf01}/geolocation.parquet")
    got = {
        r[0]: (r[1], r[2])
        for r in exact_medians(
            geo, "geolocation_zip_code_prefix", ["geolocation_lat", "geolocation_lng"], accuracy=100
        ).collect()
    }
    ref = {r[0]: (r[1], r[2]) for r in duck(sf01).execute(exploration.EXACT_GEOLOCATION_MEDIANS_SQL).fetchall()}
    assert set(got) == set(ref)
    for k, (a, b) in ref.items():
        assert _same(got[k][0], a) and _same(got[k][1], b), k
