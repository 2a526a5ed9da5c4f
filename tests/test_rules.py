"""Edge cases of the form rules, each judged the way a browser form judges it.

All values are made up for the test; they probe white space, UTF-16
lengths, number and date parsing and pattern anchoring.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.operators import rules as R

AS_OF = "2024-01-15"

# field -> (rule, passes, invalid, required)
def cases():
    return {
        "fullName": (R.check_pattern("fullName", R.NAME_PATTERN),
                     ["Ana", "O'Neil", "---", "\u00d7\u00f7\u00d7", "A\u00a0B"],
                     ["Al", "\u0141ukasz", "J. Doe", "O\u2019Neil", "Jose\u0301"],
                     ["", "\t\u00a0\ufeff", None]),
        "jobTitle": (R.check_min_length("jobTitle", 2), ["VP", "\U0001F600"], [" x ", "\u0085"], [" "]),
        "email": (R.check_pattern("email", R.EMAIL_PATTERN),
                  ["a@b.co", " a@b.co ", "a@b..c", "a@b.\U0001F600"],
                  ["a@b.c", "a b@c.de", "a@@b.co", "a\u00a0b@c.de"], [""]),
        "phone": (R.check_pattern("phone", R.PHONE_PATTERN),
                  ["1234567", "-------", "+12345678901234567890"],
                  ["+123456", "123456789012345678901", "555.010.0000"], [""]),
        "companyName": (R.check_min_length("companyName", 2), ["AB"], ["A"], [None]),
        "country": (R.check_one_of("country", R.COUNTRIES), ["US", "ES", "BOTH"], ["us", " US", "FR"], [""]),
        "warehouseCount": (R.check_integer_range("warehouseCount", 1, 50), ["1", "50", "3.0", "1e1"],
                           ["0", "51", "2.5", "1d", "1_0", "0x10"], [""]),
        "website": (R.check_prefix_pattern("website", R.URL_PATTERN, required=False),
                    ["", None, "http://a.b", "https://a b.c d"],
                    ["HTTP://a.b", "https://localhost", "ftp://a.b"], []),
        "monthlyShipments": (R.check_number_range("monthlyShipments", 100, 2_000_000),
                             ["100", "2000000", "100.5"],
                             ["99.9", "2000001", "1,000", "Infinity", "1e999"], [""]),
        "returnsRate": (R.check_number_range("returnsRate", 0, 100), ["0", "100", "22.55", ".5"],
                        ["-0.1", "100.1", "NaN"], [" "]),
        "goLiveDate": (R.check_not_before("goLiveDate", AS_OF), ["2024-01-15", "2024-02-29"],
                       ["2024-01-14", "2025", "2024-02-30", "2024-2-5"], [""]),
        "priority": (R.check_one_of("priority", R.PRIORITIES), ["alta", "media", "baja"],
                     ["Alta", "high"], [""]),
        "mainPain": (R.check_min_length("mainPain", 20), ["12345678901234567890"],
                     [" 1234567890123456789 "], ["\n"]),
    }


FIELDS = ("fullName", "jobTitle", "email", "phone", "companyName", "country", "warehouseCount", "website",
          "monthlyShipments", "returnsRate", "goLiveDate", "priority", "mainPain")


def _codes(spark, rule, values, dtype=T.StringType()):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField(rule.field, dtype)])
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], schema)
    rows = df.select("i", rule.code(F.col(rule.field)).alias("code")).orderBy("i").collect()
    return [r["code"] for r in rows]


@pytest.mark.parametrize("field", FIELDS)
def test_text_rule_edge_cases(spark, field):
    rule, ok, bad, blank = cases()[field]
    values = ok + bad + blank
    expected = [None] * len(ok) + ["invalid"] * len(bad) + ["required"] * len(blank)
    assert _codes(spark, rule, values) == expected


def test_consent_flag(spark):
    rule = R.check_accepted("privacyAccepted")
    assert _codes(spark, rule, [True, False, None], T.BooleanType()) == [None, "required", "required"]


def test_services_selection(spark):
    rule = R.check_any_selected("services")
    got = _codes(spark, rule, [["cx"], ["unlisted"], [], None], T.ArrayType(T.StringType()))
    assert got == [None, None, "required", "required"]


def test_rule_set_is_in_form_order(spark):
    assert tuple(r.field for r in R.application_rules()) == R.FORM_ORDER
