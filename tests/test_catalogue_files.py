"""Raw catalogue files of any encoding, against Python's CSV reader and by hand."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from tablewright.plans import catalogue_files
from tablewright.plans.catalogue_files import FIELDS
from tablewright.sources.csv import csv_fields, csv_records

from .conftest import data_root


def plain_items(name, content):
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        encoding, text = "UTF-16", content.decode("utf-16")
    else:
        try:
            encoding, text = "UTF-8", content.decode("utf-8-sig")
        except UnicodeDecodeError:
            encoding, text = "Latin-1", content.decode("latin-1")
    header, *records = [r for r in csv.reader(io.StringIO(text, newline="")) if r] or [[]]
    for r in records:
        if len(r) == len(header) and set(FIELDS) <= set(header):
            found = dict(zip(header, r))
            if found["Price"].isascii() and found["Price"].isdigit():
                yield (name, encoding, *[found[f] for f in FIELDS[:-1]], int(found["Price"]))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_items_are_those_of_a_plain_reader(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    files = spark.read.parquet(os.path.join(data_dir, "raw_files.parquet")).collect()
    want = sorted(i for f in files for i in plain_items(f.file_name, bytes(f.content)))
    items = catalogue_files.catalogue_files_load(spark, data_dir)
    assert sorted(tuple(r) for r in items.collect()) == want and want
    assert items.columns == ["file_name", "encoding", *map(str.lower, FIELDS)]
    bad = catalogue_files.catalogue_malformed_records(spark, data_dir)
    assert {r.file_name for r in bad.collect()} <= {f.file_name for f in files}


def test_odd_files(spark):
    head = ",".join(FIELDS)
    files = {
        "quotes": f'{head}\r\n1,"A, B","say ""hi""\nthere",,15,8,,2,007\r\n\r\n2,c,d,e,f,g,h,i,12.5\r\n3,too,few\r\n',
        "no price": "Id,Company\n1,a\n", "empty": "", "only a header": head, "blank": "\n\n",
        "more columns": f"Price,{','.join(FIELDS[:-1])},Note\n5,1,a,b,c,d,e,f,g,x\n5,1,a,b,c,d,e,f,g\n",
    }
    rows = spark.createDataFrame([(n, bytearray(t.encode())) for n, t in files.items()], "file_name string, content binary")
    found = catalogue_files.catalogue_records(rows).collect()
    assert sorted((r.file_name, r.id, r.product, r.price) for r in found if not r.malformed) == [
        ("more columns", "1", "b", 5), ("quotes", "1", 'say "hi"\nthere', 7)
    ]
    assert sorted((r.file_name, r.record) for r in found if r.malformed) == [
        ("more columns", "5,1,a,b,c,d,e,f,g"), ("no price", "1,a"), ("quotes", "2,c,d,e,f,g,h,i,12.5"), ("quotes", "3,too,few")
    ]


def test_fields_of_a_record(spark):
    texts = [',', 'a', '"",x', '"a""b",', ',"1\n2",é', '""""']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t"), csv_fields(F.col("t")).alias("f"), csv_records(F.col("t")).alias("r"))
    for r in rows.collect():
        assert r.f == next(csv.reader([r.t] if "\n" not in r.t else io.StringIO(r.t, newline=""))) and r.r == [r.t]


def test_encodings_of_the_raw_files(spark):
    contents = {"a": "é".encode("utf-16"), "b": "é".encode(), "c": "é".encode("latin-1"), "d": b"", "e": "ab".encode("utf-16-le")}
    rows = spark.createDataFrame([(n, bytearray(c)) for n, c in contents.items()], "file_name string, content binary")
    got = {r.file_name: (r.bytes, r.nul_share, r.encoding) for r in catalogue_files.encoding_audit(rows).collect()}
    assert got == {"a": (4, 0.25, "UTF-16"), "b": (2, 0.0, "UTF-8"), "c": (1, 0.0, "Latin-1"), "d": (0, None, "UTF-8"), "e": (4, 0.5, "UTF-8")}
