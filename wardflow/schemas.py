"""Table and feed schemas, column maps and constraint declarations.

Everything that names a column lives here, so operators can stay generic.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a weekly HHS capacity file, in file order; all read as text.
HHS_FEED_COLUMNS = [
    "hospital_pk",
    "state",
    "hospital_name",
    "address",
    "city",
    "zip",
    "fips_code",
    "geocoded_hospital_address",
    "collection_week",
    "all_adult_hospital_beds_7_day_avg",
    "all_pediatric_inpatient_beds_7_day_avg",
    "all_adult_hospital_inpatient_bed_occupied_7_day_avg",
    "all_pediatric_inpatient_bed_occupied_7_day_avg",
    "total_icu_beds_7_day_avg",
    "icu_beds_used_7_day_avg",
    "inpatient_beds_used_covid_7_day_avg",
    "staffed_icu_adult_patients_confirmed_covid_7_day_avg",
]

# Feed measure column -> stored weekly_logs column, in stored order.
MEASURE_MAP = {
    "all_adult_hospital_beds_7_day_avg": "adult_beds_available_avg",
    "all_pediatric_inpatient_beds_7_day_avg": "pediatric_beds_available_avg",
    "all_adult_hospital_inpatient_bed_occupied_7_day_avg": "adult_beds_occupied_avg",
    "all_pediatric_inpatient_bed_occupied_7_day_avg": "pediatric_beds_occupied_avg",
    "total_icu_beds_7_day_avg": "icu_beds_available_avg",
    "icu_beds_used_7_day_avg": "icu_beds_occupied_avg",
    "inpatient_beds_used_covid_7_day_avg": "confirmed_covid_hospitalized_avg",
    "staffed_icu_adult_patients_confirmed_covid_7_day_avg": "confirmed_covid_icu_avg",
}
MEASURES = list(MEASURE_MAP.values())

# Header names of a quality release CSV -> snake-case feed column names.
QUALITY_CSV_HEADER = {
    "Facility ID": "facility_id",
    "Facility Name": "facility_name",
    "Address": "address",
    "City": "city",
    "State": "state",
    "ZIP Code": "zip_code",
    "County Name": "county_name",
    "Hospital Type": "hospital_type",
    "Hospital Ownership": "hospital_ownership",
    "Emergency Services": "emergency_services",
    "Hospital overall rating": "hospital_overall_rating",
}
QUALITY_FEED_COLUMNS = list(QUALITY_CSV_HEADER.values())

# Tokens that mean "not reported" in a measure, besides null and -999999.
NA_TOKENS = ["", "NA", "N/A", "nan", "NaN", "null", "NULL", "None", "#N/A", "<NA>"]
NOT_REPORTED = -999999.0

# The stored quality rating domain, in report order.
RATING_DOMAIN = ["1", "2", "3", "4", "5", "Not Available"]
NOT_AVAILABLE = "Not Available"

LOCATIONS_SCHEMA = StructType(
    [
        StructField("zipcode", StringType()),
        StructField("state", StringType()),
        StructField("city", StringType()),
    ]
)

HOSPITAL_SCHEMA = StructType(
    [
        StructField("hospital_pk", StringType()),
        StructField("hospital_name", StringType()),
        StructField("address", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("fips_code", StringType()),
        StructField("zipcode", StringType()),
    ]
)
HOSPITAL_COLUMNS = HOSPITAL_SCHEMA.fieldNames()
# Columns each feed owns in the hospital table (the key excluded).
HHS_OWNED = ["hospital_name", "address", "longitude", "latitude", "fips_code", "zipcode"]
QUALITY_OWNED = ["hospital_name", "address", "zipcode"]

WEEKLY_SCHEMA = StructType(
    [StructField("collection_week", DateType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
    + [StructField("hospital_pk", StringType())]
)
WEEKLY_COLUMNS = WEEKLY_SCHEMA.fieldNames()
# Output order used by the load jobs: key first, then measures.
WEEKLY_OUTPUT_COLUMNS = ["hospital_pk", "collection_week"] + MEASURES

QUALITY_SCHEMA = StructType(
    [
        StructField("quality_rating", StringType()),
        StructField("date_updated", DateType()),
        StructField("type_of_hospital", StringType()),
        StructField("type_of_ownership", StringType()),
        StructField("emergency_services", BooleanType()),
        StructField("hospital_pk", StringType()),
    ]
)
QUALITY_COLUMNS = QUALITY_SCHEMA.fieldNames()
QUALITY_OUTPUT_COLUMNS = [
    "hospital_pk",
    "date_updated",
    "quality_rating",
    "type_of_hospital",
    "type_of_ownership",
    "emergency_services",
]

FEED_FILES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("feed", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("date_arg", DateType()),
    ]
)

REJECTS_SCHEMA = StructType(
    [
        StructField("load_id", StringType()),
        StructField("feed", StringType()),
        StructField("source_file", StringType()),
        StructField("stage", StringType()),
        StructField("source_row", LongType()),
        StructField("hospital_pk", StringType()),
        StructField("reason", StringType()),
        StructField("observed", DoubleType()),
        StructField("bound", DoubleType()),
        StructField("message", StringType()),
    ]
)

STORED_TABLES = {
    "locations": LOCATIONS_SCHEMA,
    "hospital": HOSPITAL_SCHEMA,
    "weekly_logs": WEEKLY_SCHEMA,
    "hospital_quality": QUALITY_SCHEMA,
}

# Primary keys and required columns of the stored tables.
PRIMARY_KEYS = {
    "locations": ["zipcode"],
    "hospital": ["hospital_pk"],
    "weekly_logs": ["hospital_pk", "collection_week"],
    "hospital_quality": ["hospital_pk", "date_updated"],
}
NOT_NULL = {
    "locations": ["zipcode", "state", "city"],
    "hospital": ["hospital_pk", "hospital_name", "zipcode"],
    "weekly_logs": ["collection_week", "hospital_pk"],
    "hospital_quality": ["quality_rating", "date_updated", "hospital_pk"],
}
# (child table, column, parent table, parent column, check name)
FOREIGN_KEYS = [
    ("hospital", "zipcode", "locations", "zipcode", "zipcode references locations"),
    ("weekly_logs", "hospital_pk", "hospital", "hospital_pk", "hospital_pk references hospital"),
    ("hospital_quality", "hospital_pk", "hospital", "hospital_pk", "hospital_pk references hospital"),
]
# Occupied-style column bounded by its capacity-style column.
CROSS_BOUNDS = [
    ("adult_beds_occupied_avg", "adult_beds_available_avg"),
    ("pediatric_beds_occupied_avg", "pediatric_beds_available_avg"),
    ("icu_beds_occupied_avg", "icu_beds_available_avg"),
    ("confirmed_covid_icu_avg", "confirmed_covid_hospitalized_avg"),
]
# Fixed-width code columns: (table, column), at most five characters.
CODE_COLUMNS = [("locations", "zipcode"), ("hospital", "zipcode"), ("hospital", "fips_code")]

# Capacity rules, in the order they are applied; the first broken one is the
# reject reason. Each rule is (reason, observed column, bound column).
CAPACITY_RULES = [
    ("ICU occupied > available", "icu_beds_occupied_avg", "icu_beds_available_avg"),
    ("Adult beds occupied > available", "adult_beds_occupied_avg", "adult_beds_available_avg"),
    ("Pediatric beds occupied > available", "pediatric_beds_occupied_avg", "pediatric_beds_available_avg"),
    ("COVID ICU > COVID hospitalized", "confirmed_covid_icu_avg", "confirmed_covid_hospitalized_avg"),
]
