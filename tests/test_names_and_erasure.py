"""Lists of search terms, nearly equal names, and the erasure of deleted customers."""

import random
import re

from pyspark.sql import functions as F

import models
from emporium.plans import erasure, names
from emporium.sources.tables import read_tables
from emporium.sources.versions import TableVersions
from helpers import rows


def test_terms_with_wildcards_and_signs(spark):
    texts = ["Red Kettle", "kettle_lid 5%", "Käse", "a\\b", "", "ab", "x" * 256, "KETTLE", "50% off"]
    terms = ["kettle", "KET%LE", "k_ttle", "%", "_", "__", "\\", "a\\b", "%%_%", "ä", "a", "zzz", "zz%q", "e l", "5%"]
    found = names.match_terms(spark.createDataFrame([(t,) for t in terms], "term string"), spark.createDataFrame(list(enumerate(texts)), "id long, name string"))

    def fits(term, text):
        pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in term.lower())
        return re.search(pattern, text.lower(), re.DOTALL) is not None

    assert rows(found) == sorted(((t, k) for t in terms for k, x in enumerate(texts) if fits(t, x)), key=repr)


def test_a_product_counts_once_per_term(spark):
    products = spark.createDataFrame([(1, "Pan"), (2, "Pot")], "id long, name string")
    categories = spark.createDataFrame([(1, "Pans"), (2, "Pan lids")], "id long, name string")
    links = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (9, 1), (2, 7)], "product_id long, category_id long")
    terms = spark.createDataFrame([("pan",), ("pan",), ("lid",), ("none",)], "term string")
    assert rows(names.count_search_hits(terms, products, links, categories)) == [("lid", 0, 1), ("none", 0, 0), ("pan", 1, 1)]


def test_similar_names_equal_brute_force(spark):
    r = random.Random(7)
    made = ["".join(r.choices("abc ", k=r.randint(0, 9))) + r.choice(["", " with a long common ending"]) for _ in range(250)]
    sets = [{x.lower()[k : k + 3] for k in range(len(x) - 2)} for x in made]
    want = [(a, b, round(len(x & y) / len(x | y), 6)) for a, x in enumerate(sets) for b, y in enumerate(sets) if a < b and x and y and 5 * len(x & y) >= 3 * len(x | y)]
    assert rows(names.similar_names(spark.createDataFrame(list(enumerate(made)), "id long, name string"))) == sorted(want, key=repr)


def test_similar_names_of_frequent_pieces_looked_up_in_parts(spark):
    r = random.Random(8)
    made = [f"{r.choice(['Kestrava', 'Lumo'])} {r.choice(['desk lamp', 'mat', 'mat with a long common ending'])} {r.randrange(10 ** r.randint(1, 5))}" for _ in range(200)]
    sets = [{x.lower()[k : k + 3] for k in range(len(x) - 2)} for x in made]
    want = [(a, b, round(len(x & y) / len(x | y), 6)) for a, x in enumerate(sets) for b, y in enumerate(sets) if a < b and 5 * len(x & y) >= 3 * len(x | y)]
    found = names.similar_names(spark.createDataFrame(list(enumerate(made)), "id long, name string"), part=7)
    assert rows(found) == sorted(want, key=repr)


def test_deleted_customers_are_erased_everywhere(spark, sf001, tmp_path):
    users, *personal = read_tables(spark, sf001, "users", *erasure.PERSONAL)
    tables = dict(zip(erasure.PERSONAL, personal, strict=True))
    requests = [r.asDict() for r in tables["auth_requests"].collect()]
    verdicts = models.accounts([u.asDict() for u in users.collect()], requests)
    live = {u.email.lower() for u in users.collect()}
    erased = set()
    for r in sorted(requests, key=lambda r: (r["ts"], r["request_id"])):
        if r["kind"] != "login" and verdicts[r["request_id"]]["message"] is None:
            (live.discard if r["kind"] == "delete" else live.add)(r["email"].lower())
            erased |= {r["email"].lower()} if r["kind"] == "delete" else set()
    erased -= live
    versions = TableVersions(spark, str(tmp_path))
    report = {r.table_name: tuple(r[1:]) for r in erasure.erase_deleted(versions, users, tables).collect()}
    assert len(erased) > 0 and set(report) == set(tables)
    pseudonyms = {}
    for name, table in tables.items():
        emails = [r.email.lower() for r in table.where("email IS NOT NULL").collect()]
        hit = [e for e in emails if e in erased]
        assert report[name] == (len(hit), len(set(hit))), name
        key = table.columns[0]
        before, after = ({r[0]: r for r in t.collect()} for t in (table, versions.read(name)))
        assert versions.read(name).count() == table.count()
        for k, row in after.items():
            old = before[k].asDict()
            if (old["email"] or "").lower() in erased:
                assert pseudonyms.setdefault(old["email"].lower(), row.email) == row.email
                old |= {"email": row.email, **dict.fromkeys(erasure.PERSONAL[name])}
            assert row.asDict() == old, (name, key, k)
    assert len(set(pseudonyms.values())) == len(pseudonyms)
    assert {r.email.lower() for r in versions.read("users").select(F.col("email")).collect()} == live
