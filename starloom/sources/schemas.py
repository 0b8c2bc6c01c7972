"""Declared schemas of the three raw sources. Every raw cell is text except the contact
id and the two timestamps of the contact extracts."""

from __future__ import annotations

from pyspark.sql import types as T

BANK_CONTACT_TEXT_COLUMNS = (
    "age", "job", "marital", "education", "default", "balance", "housing", "loan", "contact",
    "day", "month", "duration", "campaign", "pdays", "previous", "poutcome", "y", "emp_var_rate",
)

BANK_CONTACTS = T.StructType(
    [T.StructField("contact_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in BANK_CONTACT_TEXT_COLUMNS]
    + [
        T.StructField("contacted_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SCHOOL_ID_COLUMNS = ("ope_id", "school", "state", "zip_code", "school_type")
SCHOOL_QUARTER_METRICS = ("recipients", "loans_originated", "loan_amount_usd", "disbursements", "disbursement_amount_usd")

SCHOOL_LOANS = T.StructType(
    [T.StructField(c, T.StringType()) for c in SCHOOL_ID_COLUMNS]
    + [T.StructField(f"{m}_q{q}", T.StringType()) for q in range(1, 5) for m in SCHOOL_QUARTER_METRICS]
    + [T.StructField("notes", T.StringType())]
)

YEAR_ENTRY = T.StructType([T.StructField("year", T.StringType()), T.StructField("value", T.StringType())])
INDICATOR = T.StructType(
    [
        T.StructField("indicator_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("years", T.ArrayType(YEAR_ENTRY)),
    ]
)
COUNTRY_INDICATORS = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("indicators", T.ArrayType(INDICATOR)),
    ]
)

# Key names used by the indicator documents' JSON form, next to the table's names.
INDICATOR_JSON_KEYS = {
    "country_code": "Country Code",
    "country_name": "Country Name",
    "indicators": "Indicators",
    "indicator_code": "Indicator Code",
    "indicator_name": "Indicator Name",
    "years": "Years",
    "year": "Year",
    "value": "Indicator Value for Year",
}

RAW_SOURCES = {
    "bank_contacts": BANK_CONTACTS,
    "school_loans": SCHOOL_LOANS,
    "country_indicators": COUNTRY_INDICATORS,
}
