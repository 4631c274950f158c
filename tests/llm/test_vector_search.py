import duckdb
import numpy as np
import pytest

from kestrel.llm.vector_search import run_top_inner_products, top_inner_products
from kestrel.llm.vector_search_sql import TOP_INNER_PRODUCTS_SQL
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{root}/embeddings.parquet')")
    assert_same(run_top_inner_products(spark, root), con, TOP_INNER_PRODUCTS_SQL)


def test_ties_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("kestrel.llm.vector_search.QUERY_BLOCK", 3)
    monkeypatch.setattr("kestrel.llm.vector_search.VECTOR_BLOCK", 7)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist(), "x") for i in range(80)]
    odd = [(100, None, "x"), (105, [1.0, None], "x"), (110, [float("nan")], "x"), (115, [float("inf")], "x"), (None, [1.0], "x"), (120, [], "x"), (0, rows[0][1], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, ids string")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows} | {120: np.zeros(6, int)}
    want = []
    for q in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_inner_products(frame, every=5, k=4).collect())) == sorted(want)
    assert top_inner_products(frame.limit(0)).count() == 0
    assert top_inner_products(frame.where("vec_id = 50")).count() == 0
