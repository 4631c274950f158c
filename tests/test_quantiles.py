import numpy as np
import pytest

from kestrel.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("kind", ["continuous", "repeated", "far apart", "tiny", "constant"])
def test_matches_numpy_linear(spark, kind):
    rng = np.random.default_rng(3)
    if kind == "continuous":
        data = {"a": rng.normal(size=5000), "b": rng.exponential(size=3000)}
    elif kind == "repeated":
        # Made-up skewed column: a third of all rows share one value.
        data = {"a": np.concatenate([np.zeros(4000), rng.integers(0, 20, 8000).astype(float)]),
                "b": rng.integers(0, 3, 500).astype(float)}
    elif kind == "far apart":
        data = {"a": np.concatenate([rng.normal(size=30_000) * 1e-9, rng.normal(size=30_001) * 1e12]), "b": -rng.random(2) * 1e300}
    elif kind == "tiny":
        data = {"a": np.array([1.0, 2.0, 3.0, 4.0]), "b": np.array([7.0])}
    else:
        data = {"a": np.full(100, 2.5), "b": np.array([1.0, 1.0])}
    rows = [(g, float(v)) for g, vs in data.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.quantiles) for r in exact_quantiles(df, "v", ["g"], PROBS).collect()}
    for g, vs in data.items():
        n, qs = got[g]
        assert n == len(vs)
        assert np.allclose(qs, np.quantile(vs, PROBS), rtol=1e-12, atol=1e-12)


def test_every_small_size(spark):
    rows = [(n, float((7 * i) % n)) for n in range(1, 60) for i in range(n)]
    probs = [i / 16 for i in range(17)]
    for r in exact_quantiles(spark.createDataFrame(rows, "g int, v double"), "v", ["g"], probs, few_groups=True).collect():
        assert np.allclose(r.quantiles, np.quantile([v for g, v in rows if g == r.g], probs))


def test_without_groups(spark):
    vals = np.random.default_rng(5).uniform(size=2000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = exact_quantiles(df, "v", [], [0.5]).first()
    assert r.n == 2000 and r.quantiles[0] == pytest.approx(np.quantile(vals, 0.5), abs=1e-12)
