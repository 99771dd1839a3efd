from pyspark.sql import functions as F

from wordcell.operators import persons as ops
from wordcell.plans import persons as q

# Invented documents for the test.
DOCS = [
    ("a", '{"name":"A","age":17}'), ("b", '{"name":"B","age":17.0}'), ("c", '{"name":"C","age":17.9}'),
    ("d", '{"name":"D","age":"18"}'), ("e", '{"name":"E","age":-0.5}'), ("f", '{"name":"F","age":null}'),
    ("g", '{"name":"G"}'), ("h", '{"name":"H","age":"abc"}'), ("i", '{"name":"I","age":"NaN"}'),
    ("j", '{"name":"J","age":1e20}'), ("k", '{"age":30}'), ("l", '{"name":null,"age":30}'),
    ("m", '{"name":"M","age":{"$numberInt":"3"}}'), ("n", '{"name":"N","age":30'), ("o", '[1]'),
    ("p", '{"age": " 18.5 ", "name": " P "}'), ("q", '{"name":"Q","age":true}'), ("r", ''), ("s", '{"name":"S","age":3} trailing'),
]


def test_classification(spark):
    df = spark.createDataFrame(DOCS, "oid string, doc string")
    got = {r.oid: (r.reason, r.age) for r in ops.classify_persons(df).collect()}
    assert {k: v[1] for k, v in got.items() if v[0] is None} == {
        "a": 17, "b": 17, "c": 17, "d": 18, "e": 0, "m": 3, "p": 18}
    assert {k: v[0] for k, v in got.items() if v[0] is not None} == {
        "f": "missing_age", "g": "missing_age", "h": "bad_age", "i": "bad_age", "j": "bad_age",
        "k": "missing_name", "l": "missing_name", "n": "malformed", "o": "malformed",
        "q": "bad_age", "r": "malformed", "s": "malformed"}


def test_bind_keeps_source_text(spark):
    df = spark.createDataFrame(DOCS, "oid string, doc string")
    got = {r.oid: (r.age, r.corrupt) for r in ops.bind_documents(df).collect()}
    assert got["b"] == ("17.0", False) and got["j"] == ("1e20", False)
    assert got["m"] == ('{"$numberInt":"3"}', False) and got["d"] == ("18", False)
    assert got["n"] == (None, True) and got["f"] == (None, False)


def test_counts_partition_and_add_up(spark, sf001):
    acc = q.persons_with_age(spark, sf001)
    rej = q.person_rejects(spark, sf001)
    total = spark.read.parquet(f"{sf001}/person_docs.parquet").count()
    assert acc.count() + rej.count() == total
    assert acc.join(rej, "oid").count() == 0
    hist = q.count_by_age(spark, sf001)
    assert hist.agg(F.sum("count")).first()[0] == acc.count()
    back = {(r.age, r["count"]) for r in q.write_documents(spark, sf001).collect()}
    assert back == {(r.age, r["count"]) for r in hist.collect()}


def test_quantiles_within_rank_error(spark, sf001):
    ages = sorted(r.age for r in q.persons_with_age(spark, sf001).collect())
    n = len(ages)
    for r in q.approx_age_quantiles(spark, sf001).collect():
        below = sum(1 for a in ages if a < r.age)
        at_most = sum(1 for a in ages if a <= r.age)
        assert below <= r.q * n + 0.01 * n and at_most >= r.q * n - 0.01 * n


def test_classification_matches_python_json(spark, sf001, odd):
    import duckdb
    import brute
    for folder in (sf001, odd):
        docs = duckdb.sql(f"SELECT oid, doc FROM '{folder}/person_docs.parquet'").fetchall()
        want = {oid: brute.classify_person(doc) for oid, doc in docs}
        df = spark.read.parquet(f"{folder}/person_docs.parquet")
        got = {r.oid: (r.reason, r.name if r.reason is None else None, r.age if r.reason is None else None)
               for r in ops.classify_persons(df).collect()}
        diff = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
        assert not diff, list(diff.items())[:5]


def test_bound_documents_match_python_json(spark, sf001, odd):
    import json

    import duckdb
    for folder in (sf001, odd):
        docs = dict(duckdb.sql(f"SELECT oid, doc FROM '{folder}/person_docs.parquet'").fetchall())
        got = {r.oid: r for r in ops.bind_documents(spark.read.parquet(f"{folder}/person_docs.parquet")).collect()}
        for oid, doc in docs.items():
            try:
                obj = json.loads(doc)
            except ValueError:
                obj = None
            r = got[oid]
            if not isinstance(obj, dict):
                assert r.corrupt and r.name is None and r.age is None, (oid, doc)
                continue
            assert not r.corrupt
            for field in ("name", "city"):
                v = obj.get(field)
                assert getattr(r, field) == (v if isinstance(v, str) else None), (oid, doc)
            tags = obj.get("tags")
            if isinstance(tags, list) and all(isinstance(t, str) for t in tags):
                assert r.tags == tags, (oid, doc)
            elif tags is None:
                assert r.tags is None
            age = obj.get("age")
            if age is None:
                assert r.age is None, (oid, doc)
            elif isinstance(age, str):
                assert r.age == age, (oid, doc)
            else:
                assert r.age is not None and json.loads(r.age) == age, (oid, doc)


def test_single_quoted_documents_are_malformed(spark):
    rows = spark.createDataFrame([("{'name':'A','age':3}",)], "doc string")
    assert [r["reason"] for r in ops.person_rejects(rows, keep=()).collect()] == ["malformed"]


# Invented documents whose fields are not of the expected type, or that are not one object.
ODD_DOCS = {
    "two": '{"name":"A","age":3} {"x":1}', "brace": '{"name":"A","age":3}}', "text": '{"name":"A","age":"{\\"$numberInt\\":\\"3\\"}"}',
    "nested": '{"name":"A","age":7,"x":{"age":9}}', "number": '{"name":5,"age":1e1,"tags":["a",1]}',
    "spaced": ' { "age" : 5.10 , "tags" : [ "a, b" , "c\\"]" ] , "name" : "\\u0041" , "city" : [] } ', "last": '{"name":"A","name":"B","age":1,"age":2}',
    "mixed": '{"name":"A","age":{"$numberInt": "4"},"tags":["a",null]}', "none": '{"name":"A","age":4,"tags":[]}',
}


def test_fields_keep_type_and_source_text(spark):
    df = spark.createDataFrame(list(ODD_DOCS.items()), "oid string, doc string")
    got = {r.oid: (r.reason, r.age) for r in ops.classify_persons(df).collect()}
    assert got == {"two": ("malformed", None), "brace": ("malformed", None), "text": ("bad_age", None), "nested": (None, 7),
                   "number": (None, 10), "spaced": (None, 5), "last": (None, 2), "mixed": (None, 4), "none": (None, 4)}
    bound = {r.oid: tuple(r)[1:] for r in ops.bind_documents(df).collect()}
    assert bound == {
        "two": (None, None, None, None, True), "brace": (None, None, None, None, True),
        "text": ("A", '{"$numberInt":"3"}', None, None, False), "nested": ("A", "7", None, None, False),
        "number": (None, "1e1", None, None, False), "spaced": ("A", "5.10", None, ["a, b", 'c"]'], False),
        "last": ("B", "2", None, None, False), "mixed": ("A", '{"$numberInt": "4"}', None, None, False),
        "none": ("A", "4", None, [], False)}
