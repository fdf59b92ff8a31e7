"""Offer row keys on lines built here (made up for the test): keys without a
separator collide when origin and destination split differently."""

import pytest

from tablekit.plans.offer_jobs import ingest_offers, key_collisions, load_crawl_days, read_offers

# Made-up crawl lines: url, origin, destination, start, price, traffic, hotel.
LINES = [
    "u1,新安江,北港,2024-05-01 08:00,100,bus,h",
    "u2,新安,江北港,2024-05-01 08:00,120,bus,h",
    "u3,新安江,北港,2024-05-01 08:00,90,bus",
    "u4,ab,c,2024-05-02 09:00,50,air,h",
    "u5,a,bc,2024-05-02 09:00,55,air,h",
    "u6,a,bc,2024-05-02 10:00,55,air,h",
    "",
    "u7,short",
]


def test_collisions(spark):
    lines = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "line_no int, line string")
    got = {(r.rowkey, r.n_triples) for r in key_collisions(lines).collect()}
    assert got == {("新安江北港2024-05-01 08:00", 2), ("abc2024-05-02 09:00", 2)}


def offers_of(spark, path):
    return {r.rowkey: (r.url, r.price, r.hotel) for r in read_offers(spark, path).collect()}


def test_later_load_replaces_whole_records(spark, scratch):
    load = lambda ts, *lines: ingest_offers(
        spark, spark.createDataFrame([(line,) for line in lines], "line string"), f"{scratch}/table", f"{scratch}/staging", ts
    )
    load(1, "z,a,b,1,100,bus,inn", "y,c,d,2,70,air,inn")
    load(2, "m,a,b,1,90,bus")
    assert offers_of(spark, f"{scratch}/table") == {"ab1": ("m", "90", None), "cd2": ("y", "70", "inn")}


def test_crawl_days_in_any_order(spark, scratch):
    def load(day, line, load_no=0):
        lines = spark.createDataFrame([(f"offers_{day}_00.csv", line)], "file_name string, line string")
        load_crawl_days(spark, lines, f"{scratch}/table", f"{scratch}/staging", load_no)
        return offers_of(spark, f"{scratch}/table")["ab1"]

    assert load("20240102", "m,a,b,1,90,bus,") == ("m", "90", "")
    assert load("20240101", "z,a,b,1,100,bus,inn") == ("m", "90", "")
    assert load("20240102", "m,a,b,1,90,bus,") == ("m", "90", "")
    assert load("20240102", "c,a,b,1,95,bus", load_no=1) == ("c", "95", None)
    with pytest.raises(ValueError):
        load("20240102", "c,a,b,1,95,bus", load_no=1000)
