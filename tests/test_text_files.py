"""Comma-separated inputs: what must survive, and what must stop the load."""

import pytest

from marketstar.sources.raw import read_raw


def _file(tmp_path, text):
    path = tmp_path / "input.csv"
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_text_survives_and_empty_text_is_not_null(spark, tmp_path):
    path = _file(tmp_path, 'a,b,c,d,e\nc1,u1,00123," São, ""Paulo""\nSul ",\nc2,u2,"",x,SP\n')
    rows = [tuple(r) for r in read_raw(spark, path, "buyer_rows", "csv").collect()]
    assert sorted(rows) == [("c1", "u1", "00123", ' São, "Paulo"\nSul ', None), ("c2", "u2", "", "x", "SP")]


def test_location_rows_are_numbered_in_file_order(spark, tmp_path):
    path = _file(tmp_path, "zip,lat,lng,city,state\n9,1.5,2.5,b,X\n1,,,a,Y\n9,0,0,c,X\n")
    rows = read_raw(spark, path, "geo_points", "csv").orderBy("line_no").collect()
    assert [(r.line_no, r.zip_code, r.city) for r in rows] == [(1, "9", "b"), (2, "1", "a"), (3, "9", "c")]


@pytest.mark.parametrize("price", ["12.345", "abc", "123456789012.00"])
def test_value_that_does_not_fit_stops_the_load(spark, tmp_path, price):
    path = _file(tmp_path, f"order,item,product,seller,ship,price,freight\no1,1,p1,s1,2018-01-02 03:04:05,{price},1.00\n")
    with pytest.raises(Exception, match="price holds a value that does not fit"):
        read_raw(spark, path, "purchase_lines", "csv")
