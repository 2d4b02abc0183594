"""Catalog uploads: record parsing, line faults and the whole-file import."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import models
from emporium.functions.expressions import parse_price
from emporium.plans import catalog
from emporium.sources.catalog_csv import catalog_records_frame
from emporium.sources.tables import read_tables, schema

T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _uploads(spark, contents):
    """Catalog uploads made up for the tests, some deliberately broken."""
    rows = [(i + 1, T0 + dt.timedelta(hours=i), "owner@shop.cc", f"f{i}.csv", c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, schema("catalog_uploads"))


def _products(spark, names):
    return spark.createDataFrame(
        [(i + 1, n, Decimal("1.000000")) for i, n in enumerate(names)], schema("shop_products")
    )


def test_records_follow_csv_rules(spark):
    content = '﻿A|B,Lamp,1.50\r\n\r\nC,"Desk, oak ""XL""",2\nD,Only two\nE,x,1,extra\n'
    got = [tuple(r) for r in catalog_records_frame(_uploads(spark, [content, "", None])).orderBy("line_no").collect()]
    assert got == [
        (1, 0, 3, "﻿A|B", "Lamp", "1.50"),
        (1, 1, 0, None, None, None),
        (1, 2, 3, "C", 'Desk, oak "XL"', "2"),
        (1, 3, 2, "D", "Only two", None),
        (1, 4, 4, "E", "x", "1"),
    ]


def test_upload_errors_rank_by_class_then_line(spark):
    contents = [
        None,
        "A,P1,x\nA,P2,1\nA,P3",                 # price fault on line 0, field count on line 2
        "A,P4,0\nA,P5,nan\n",
        "A,P6, 1.5 \nA,P7,1e3\nB,p6,2\n",       # repeated name (other case)
        "A,Old lamp,2\n",                       # stored name in other case
        "A,,2\n",                               # empty name
        "A,Q1,1\nA,Q2,2\n",                     # accepted
        "A,q2,3\n",                             # name of an accepted earlier upload
        "",                                     # empty file: accepted, adds nothing
        "A,P4,2\n",                             # P4 was only in a rejected upload
    ]
    uploads = _uploads(spark, contents)
    products = _products(spark, ["old LAMP"])
    got = {r.upload_id: (r.accepted, r.message, r.products_added)
           for r in catalog.judge_uploads(uploads, products)[0].collect()}
    assert got == {
        1: (False, "Field file is missing.", 0),
        2: (False, "Incorrect number of values on line 2.", 0),
        3: (False, "Incorrect price on line 0.", 0),
        4: (False, "Product p6 already exists.", 0),
        5: (False, "Product Old lamp already exists.", 0),
        6: (False, "Product  already exists.", 0),
        7: (True, None, 2),
        8: (False, "Product q2 already exists.", 0),
        9: (True, None, 0),
        10: (True, None, 1),
    }


def test_prices(spark):
    got = {r.p: r.v for r in spark.createDataFrame(
        [(p,) for p in ["1.5", " 2 ", "1e3", "0", "-1.2", "nan", "inf", "1_0", "x", "0.0000001", "0.0000005"]], "p string"
    ).select("p", parse_price("p").alias("v")).collect()}
    assert got == {
        "1.5": Decimal("1.5"), " 2 ": Decimal("2"), "1e3": Decimal("1000"), "0": None, "-1.2": None, "nan": None,
        "inf": None, "1_0": None, "x": None, "0.0000001": None, "0.0000005": Decimal("0.000001"),
    }


def test_conflicting_uploads_accept_in_order(spark):
    contents = ["A,N1,1\nA,N2,1\n", "A,N2,1\nA,N3,1\n", "A,N3,1\n", "A,N1,1\n"]
    got = {r.upload_id: r.accepted for r in catalog.judge_uploads(_uploads(spark, contents),
                                                                  _products(spark, []))[0].collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}


def test_load_appends_products_categories_links(spark):
    uploads = _uploads(spark, ["Kitchen|kitchen||Garden,Kettle,12.5\nGarden,Rake,3\n"])
    products = _products(spark, ["Old"])
    cats = spark.createDataFrame([(7, "GARDEN")], schema("shop_categories"))
    bridge = spark.createDataFrame([(3, 1, 7)], schema("product_categories"))
    out = catalog.load_catalog(uploads, products, cats, bridge)
    assert sorted(tuple(r) for r in out["added_products"].collect()) == [
        (2, "Kettle", Decimal("12.500000")), (3, "Rake", Decimal("3.000000"))]
    assert sorted(tuple(r) for r in out["added_categories"].collect()) == [(8, "Kitchen"), (9, "")]
    assert sorted(tuple(r) for r in out["added_links"].collect()) == [
        (4, 2, 8), (5, 2, 8), (6, 2, 9), (7, 2, 7), (8, 3, 7)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_matches_sequential_model(spark, data_root, folder):
    uploads, products = read_tables(spark, f"{data_root}/{folder}", "catalog_uploads", "shop_products")
    want = models.catalog_import([r.asDict() for r in uploads.collect()], [r.name for r in products.collect()])
    got = {r.upload_id: (r.accepted, r.message, r.products_added)
           for r in catalog.judge_uploads(uploads, products)[0].collect()}
    assert got == want


def test_line_errors_cover_every_fault(spark):
    uploads = _uploads(spark, ["A,P1,x\nA,p1,0\nA,,1\nA,,1\nB,Old,2\nZ"])
    out = catalog.line_errors(catalog.checked_records(uploads, _products(spark, ["old"])))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        (1, 0, "price", "x"),
        (1, 1, "price", "0"), (1, 1, "repeated_name", "p1"),
        (1, 2, "empty_name", ""),
        (1, 3, "empty_name", ""), (1, 3, "repeated_name", ""),
        (1, 4, "existing_name", "Old"),
        (1, 5, "field_count", "1"),
    ]


def test_search_terms(spark, sf001):
    products, bridge, cats = read_tables(spark, sf001, "shop_products", "product_categories", "shop_categories")
    everything = catalog.search_products_frame(products, bridge, cats, "", "")
    assert everything.count() == products.count()
    named = catalog.search_products_frame(products, bridge, cats, "KETTLE", "")
    assert named.where(~F.lower("name").contains("kettle")).count() == 0
    wild = catalog.search_products_frame(products, bridge, cats, "k_ttle", "")
    assert wild.count() >= named.count()


def test_folder_of_files_reads_as_uploads(spark):
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="uploads-")
    files = {"a.csv": "A,Alpha,1\nB,Beta,2\n", "b.csv": "A,Gamma,x\n", "c.csv": "A,alpha,3\n"}
    for i, (name, text) in enumerate(files.items()):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    from emporium.sources.catalog_csv import scan_catalog_csv

    uploads = scan_catalog_csv(spark, folder)
    got = {r.file_name.rsplit("/", 1)[-1]: (r.accepted, r.message) for r in
           catalog.judge_uploads(uploads, _products(spark, []))[0].join(uploads.select("upload_id", "file_name"),
                                                                       "upload_id").collect()}
    assert got == {"a.csv": (True, None), "b.csv": (False, "Incorrect price on line 0."),
                   "c.csv": (False, "Product alpha already exists.")}


def test_records_follow_csv_quoting(spark):
    from emporium.sources.catalog_csv import catalog_records_frame

    content = ',Lamp,2\r\n"a|b","two\nlines",3\n\n"ab"cd,"say ""hi""",1,\n"open,1\n'
    rows = spark.createDataFrame([(1, content), (2, ""), (3, "\n")], "upload_id long, content string")
    got = {(r.upload_id, r.line_no): tuple(r)[2:] for r in catalog_records_frame(rows).collect()}
    assert got == {
        (1, 0): (3, "", "Lamp", "2"), (1, 1): (3, "a|b", "two\nlines", "3"), (1, 2): (0, None, None, None),
        (1, 3): (4, "abcd", 'say "hi"', "1"), (1, 4): (1, "open,1\n", None, None), (3, 0): (0, None, None, None),
    }


def test_large_prices_are_prices(spark):
    from emporium.functions.expressions import parse_price

    texts = {"1e13": True, "1e32": True, "+.5e40": True, "9" * 40: True, "nan": False, "-1e40": False, "0e99": False, "1e-99": False}
    rows = spark.createDataFrame([(p,) for p in texts], "p string")
    assert {r.p: r.v is not None for r in rows.select("p", parse_price("p").alias("v")).collect()} == texts


def test_lone_carriage_return_is_text(spark):
    from emporium.sources.catalog_csv import catalog_records_frame

    rows = spark.createDataFrame([(1, "a,b\rc,5"), (2, 'a,b\r\n"q\r\nz"\r\n')], "upload_id long, content string")
    found = [tuple(r) for r in catalog_records_frame(rows).orderBy("upload_id", "line_no").collect()]
    assert found == [(1, 0, 3, "a", "b\rc", "5"), (2, 0, 2, "a", "b", None), (2, 1, 1, "q\r\nz", None, None)]
