import os
import tempfile


from kestrel.operators.relational import likely_matches
from kestrel.plans import assistant, assistant_sql, retail
from kestrel.sources.files import list_files, read_csv_report, write_csv_report
from tests.compare import assert_same
from tests.conftest import duck_for


def test_utterance_intents_match_sql(spark, sf_dir, duck):
    assert_same(assistant.run_utterance_intents(spark, sf_dir), duck, assistant_sql.UTTERANCE_INTENTS_SQL)


def test_utterance_intents_on_odd_rows(spark, odd_dir):
    assert_same(assistant.run_utterance_intents(spark, odd_dir), duck_for(odd_dir), assistant_sql.UTTERANCE_INTENTS_SQL)


def test_routing_rules(spark):
    # Made-up utterances exercising priority, substrings and the wake word.
    texts = ["Helper play some jazz", "what TIME is it", "who the heck is Ada", "display the date", None,
             "update me", "are u single", "tell me a joke", "hello"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [(r.intent, r.argument) for r in assistant.route(df).orderBy("i").collect()]
    assert got == [("play", "  some jazz"), ("time", None), ("person", " ada"), ("play", "dis the date"),
                   ("fallback", None), ("date", None), ("single", None), ("joke", None), ("fallback", None)]


def test_report_export_round_trip(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.report: r.rows_written for r in retail.export_product_reports(spark, sf_dir, folder).collect()}
    assert got["top_sales"] == 15 and got["top_profit"] == 15 and 0 <= got["top_common"] <= 15
    want = retail.run_top_products_by_sales(spark, sf_dir)
    back = read_csv_report(spark, os.path.join(folder, "top_sales"), want.schema)
    assert back.collect() == want.collect()


def test_reports_tell_stored_text_from_missing_values(spark):
    # Made-up values that need care in a CSV file.
    values = [("null", 1), (None, None), ("", 2), ('a "b", c', 3), ("two\nlines,", -4), (" padded ", 5), ('"', 6), ("x" * 100_000 + ",", 7)]
    rows = spark.createDataFrame(values, "text string, `n.o` long").coalesce(1)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    write_csv_report(rows, path)
    assert spark.read.text(path).head(3)[1:] == [('"null",1',), ("null,null",)]
    assert [tuple(r) for r in read_csv_report(spark, path, rows.schema).collect()] == values
    write_csv_report(rows.limit(0), path)
    assert read_csv_report(spark, path, rows.schema).count() == 0


def test_manifest_lists_every_file(spark, small_dir):
    got = {r.name: r.size_bytes for r in list_files(spark, small_dir).collect()}
    want = {f: os.path.getsize(os.path.join(small_dir, f)) for f in os.listdir(small_dir)}
    assert got == want


def test_likely_matches_lose_no_row(spark):
    rows = spark.range(-5000, 5000).selectExpr("id AS key", "id * 2 AS value").union(spark.sql("SELECT CAST(NULL AS long), 1L"))
    keys = spark.range(-7000, 7000, 7).selectExpr("id AS key").union(spark.sql("SELECT CAST(NULL AS long)"))
    want = rows.join(keys, "key").count()
    got = likely_matches(rows, keys, "key")
    assert got.columns == rows.columns and got.join(keys, "key").count() == want
    assert want <= got.count() <= want + 10
    # A full bitmap lets all keys through.
    assert likely_matches(rows, keys, "key", bits=4).count() == 10_000
    assert likely_matches(rows, keys.limit(0), "key").count() == 0
