"""The listing data model: field lists, table layouts, declared types and rules.

Everything a job needs to know about the listing schema lives here as data, so
the jobs themselves stay generic over column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen fields of a scraped listing item, in item order.
ITEM_FIELDS = [
    "url", "make", "model", "price", "year", "mileage", "engine_size",
    "engine_type", "transmission", "drive_type", "condition", "steering_wheel",
    "cleared_customs", "color", "wheel_size", "interior_material", "sunroof",
    "comfort", "body_type",
]

# Raw item schema: scrape time plus every field as text.
RAW_ITEM_SCHEMA = T.StructType(
    [T.StructField("scraped_at", T.TimestampType())]
    + [T.StructField(f, T.StringType()) for f in ITEM_FIELDS]
)

# Typed item columns after cleaning, in output order.
TYPED_ITEM_COLUMNS = [
    "url", "make", "model", "price", "year", "mileage", "engine_size",
    "wheel_size", "comfort", "condition", "steering_wheel", "cleared_customs",
    "sunroof", "body_type", "engine_type", "transmission", "drive_type",
    "interior_material", "color",
]

TYPED_ITEM_TYPES = {
    "url": T.StringType(), "make": T.StringType(), "model": T.StringType(),
    "price": T.DoubleType(), "year": T.IntegerType(), "mileage": T.IntegerType(),
    "engine_size": T.DoubleType(), "wheel_size": T.IntegerType(),
    "comfort": T.IntegerType(), "condition": T.BooleanType(),
    "steering_wheel": T.BooleanType(), "cleared_customs": T.BooleanType(),
    "sunroof": T.StringType(), "body_type": T.StringType(),
    "engine_type": T.StringType(), "transmission": T.StringType(),
    "drive_type": T.StringType(), "interior_material": T.StringType(),
    "color": T.StringType(),
}

# Detail-page labels, one per item field except url and price.  A field reads
# the label made of its words capitalised (body_type -> "Body Type").
DETAIL_LABELS = [
    "Make", "Model", "Body Type", "Year", "Engine Type", "Engine Size",
    "Transmission", "Drive Type", "Mileage", "Condition", "Steering Wheel",
    "Cleared Customs", "Color", "Wheel Size", "Interior Material", "Sunroof",
    "Comfort",
]


def label_for(field: str) -> str:
    """Detail-page label of an item field: words split on '_' and capitalised."""
    return " ".join(w.capitalize() for w in field.split("_"))


# Wide-file text columns that are stripped, blank becoming NULL.
WIDE_TEXT_COLUMNS = [
    "url", "make", "model", "engine_type", "transmission", "drive_type",
    "steering_wheel", "body_type", "color", "interior_material", "condition",
    "comfort",
]
WIDE_BOOLEAN_COLUMNS = ["sunroof", "cleared_customs"]
WIDE_NUMERIC_COLUMNS = ["price", "mileage", "engine_size", "wheel_size", "year"]
WIDE_INTEGER_COLUMNS = ["year", "mileage"]

# The six tables the wide file splits into, with their columns in order.
SPLIT_TABLES = {
    "core": ["listing_id", "url"],
    "pricing": ["listing_id", "price", "year", "mileage"],
    "vehicle": ["listing_id", "make", "model"],
    "specs": ["listing_id", "engine_size", "engine_type", "transmission",
              "drive_type", "steering_wheel", "wheel_size", "comfort"],
    "appearance": ["listing_id", "body_type", "color", "interior_material",
                   "sunroof"],
    "status": ["listing_id", "cleared_customs", "condition"],
}
SATELLITES = ["pricing", "vehicle", "specs", "appearance", "status"]
LISTING_TABLES = ["core"] + SATELLITES
DATABASE_TABLES = LISTING_TABLES + ["feature", "listing_feature"]

# Columns each staged input must carry (checked before any work starts).
REQUIRED_COLUMNS = {
    "wide": ["url"],
    "core": ["listing_id", "url"],
    "pricing": ["listing_id"],
    "vehicle": ["listing_id"],
    "specs": ["listing_id"],
    "appearance": ["listing_id"],
    "status": ["listing_id"],
}

# Declared (stored) column types of the listing database.
DECLARED_TYPES = {
    "core": {"listing_id": T.LongType(), "url": T.StringType()},
    "pricing": {"listing_id": T.LongType(), "price": T.DecimalType(14, 2),
                "year": T.IntegerType(), "mileage": T.IntegerType()},
    "vehicle": {"listing_id": T.LongType(), "make": T.StringType(),
                "model": T.StringType()},
    "specs": {"listing_id": T.LongType(), "engine_size": T.DecimalType(5, 2),
              "engine_type": T.StringType(), "transmission": T.StringType(),
              "drive_type": T.StringType(), "steering_wheel": T.StringType(),
              "wheel_size": T.DecimalType(5, 2), "comfort": T.StringType()},
    "appearance": {"listing_id": T.LongType(), "body_type": T.StringType(),
                   "color": T.StringType(), "interior_material": T.StringType(),
                   "sunroof": T.BooleanType()},
    "status": {"listing_id": T.LongType(), "cleared_customs": T.BooleanType(),
               "condition": T.StringType()},
    "feature": {"feature_id": T.LongType(), "feature_name": T.StringType()},
    "listing_feature": {"listing_id": T.LongType(), "feature_id": T.LongType()},
}

# Primary keys, unique columns and not-null columns of the stored tables.
PRIMARY_KEYS = {
    "core": ["listing_id"], "pricing": ["listing_id"], "vehicle": ["listing_id"],
    "specs": ["listing_id"], "appearance": ["listing_id"],
    "status": ["listing_id"], "feature": ["feature_id"],
    "listing_feature": ["listing_id", "feature_id"],
}
UNIQUE_COLUMNS = {"core": {"unique_url": "url"},
                  "feature": {"unique_feature_name": "feature_name"}}
NOT_NULL_COLUMNS = {
    "core": ["listing_id", "url"], "pricing": ["listing_id"],
    "vehicle": ["listing_id"], "specs": ["listing_id"],
    "appearance": ["listing_id"], "status": ["listing_id"],
    "feature": ["feature_id", "feature_name"],
    "listing_feature": ["listing_id", "feature_id"],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("pricing", "listing_id", "core", "listing_id"),
    ("vehicle", "listing_id", "core", "listing_id"),
    ("specs", "listing_id", "core", "listing_id"),
    ("appearance", "listing_id", "core", "listing_id"),
    ("status", "listing_id", "core", "listing_id"),
    ("listing_feature", "listing_id", "core", "listing_id"),
    ("listing_feature", "feature_id", "feature", "feature_id"),
]

# Value-range rules: (table, rule name, column, kind).  NULL passes every rule.
RANGE_RULES = [
    ("pricing", "price_nonneg", "price", "nonneg"),
    ("pricing", "mileage_nonneg", "mileage", "nonneg"),
    ("pricing", "year_range", "year", "year"),
    ("specs", "engine_size_pos", "engine_size", "pos"),
    ("specs", "wheel_size_pos", "wheel_size", "pos"),
]
MIN_MODEL_YEAR = 1950

# Yes/no vocabularies.  The wide-file parser knows English and Armenian words
# and single letters; the pre-load cleaner knows the short English set only.
WIDE_TRUE_WORDS = ["true", "1", "yes", "y", "այո"]
WIDE_FALSE_WORDS = ["false", "0", "no", "n", "ոչ"]
STAGE_TRUE_WORDS = ["true", "1", "yes"]
STAGE_FALSE_WORDS = ["false", "0", "no"]

# Cells the wide-file reader treats as missing (the usual CSV NA tokens).
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
]

# Kilometres per mile, used when an item states its mileage in miles.
KM_PER_MILE = 1.60934
# Condition text that marks an undamaged car.
NOT_DAMAGED_TEXT = "Car is not damaged"

# Site layout defaults: host of the listing site and the seed index path.
SITE_HOST = "cars.example"
SITE_BASE_URL = "https://www.cars.example"
CARD_URL_PREFIX = "cars.example"
SEED_INDEX_PATH = "/en/category/23"
NEXT_LINK_MARKERS = ["Next", "Հաջ"]
