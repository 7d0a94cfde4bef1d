"""Duplicate facilities, worked out by hand."""

from __future__ import annotations

from wardflow.operators.facilities import duplicate_facilities


def test_matches_carry_over(spark):
    # Made-up facilities: a-b by name, b-c by address, c-d by another name of c.
    rows = [
        ("b", "St. Mary's", "1 Main St", "00001"), ("a", "ST MARYS ", None, "00001"), ("a", "ST MARYS ", None, "00001"),
        ("c", "Other", "1, main st.", "00001"), ("c", "Élan 2", None, "00002"), ("d", "élan2", "", "00002"),
        ("e", "Elan 2", None, "00002"), ("f", "St Marys", None, "00003"), ("g", "--", "..", "00001"), ("h", "!", " ", "00001"),
        ("i", "Lone", None, None), ("j", "Lone", None, None), ("k", "1 Main St", None, "00001"),
    ]
    found = duplicate_facilities(spark.createDataFrame(rows, "hospital_pk string, hospital_name string, address string, zipcode string"))
    assert sorted(tuple(r) for r in found.collect()) == [(pk, "a", 4) for pk in "abcd"]
    assert duplicate_facilities(found.selectExpr("hospital_pk", "null as hospital_name", "facility as address", "'1' as zipcode").where("false")).count() == 0
