"""Declared schemas, column lists, feature slots and default vocabularies.

Everything here is a default: every operator that uses a vocabulary or a
column list takes it as an argument.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw request fields in the order the request log stores them.
REQUEST_FIELDS = [
    ("request_id", LongType()),
    ("appOrSite", StringType()),
    ("bidfloor", DoubleType()),
    ("timestamp", LongType()),
    ("os", StringType()),
    ("size", ArrayType(LongType())),
    ("type", StringType()),
    ("interests", StringType()),
    ("media", StringType()),
    ("exchange", StringType()),
    ("publisher", StringType()),
    ("label", BooleanType()),
]

REQUEST_SCHEMA = StructType([StructField(n, t, True) for n, t in REQUEST_FIELDS])
REQUEST_COLUMNS = [n for n, _ in REQUEST_FIELDS]

# Requests waiting to be scored: no label, plus the impression id.
UNLABELED_COLUMNS = [c for c in REQUEST_COLUMNS if c != "label"] + ["impid"]

# Columns the models read, in the order the model-input projection keeps them.
MODEL_INPUT_COLUMNS = [
    "appOrSite",
    "bidfloor",
    "timestamp",
    "os",
    "size",
    "label",
    "type",
    "interests",
    "media",
    "exchange",
]

# Top-level interest categories IAB1 .. IAB26.
INTEREST_CATEGORIES = list(range(1, 27))
INTEREST_FLAG_COLUMNS = [f"IAB{i}" for i in INTEREST_CATEGORIES]

# The 33 feature slots of the click models, in vector order.
FEATURE_SLOTS = [
    "appOrSite",
    "size",
    "os",
    "bidfloor",
    "type",
    "exchange",
    "media",
] + INTEREST_FLAG_COLUMNS

# Known exchange ids, codes 1-4 in this order, as the landing zone delivers them.
KNOWN_EXCHANGES = [
    "930049df2af804ffe39de9f40979864a",
    "b990c2943610b6b46df9b80f1f108d9a",
    "8af45e9bd9a5bcd4cf19361419a8c9f2",
    "1c63fc3b6e35ed4ed624a8f0727723f9",
]

# Known media ids, codes 1-2 in this order.
KNOWN_MEDIA = [
    "fe67c3a011342bb0fbf691657cfb6889",
    "2e1b9f5a7b5df494b43a7799e9e48607",
]

# Operating-system substrings, tested in this order; the first match wins.
OS_PATTERNS = [
    (1, ["android", "Android"]),
    (2, ["ios", "iOS"]),
    (3, ["windows", "Windows Mobile OS", "WindowsMobile", "Windows Phone OS", "WindowsPhone"]),
]

# Request type texts and their codes; anything else is 5.
TYPE_CODES = [("0", 0), ("1", 1), ("2", 2), ("3", 3), ("CLICK", 4)]
TYPE_UNKNOWN_CODE = 5

# Placement kinds and their codes; anything else is 0.
APP_OR_SITE_CODES = [("app", 1), ("site", 2)]

# Interest text cleanup: the prefix and any sub-category suffix are removed.
INTEREST_STRIP_PATTERN = "IAB|-[0-9]*"
INTEREST_NULL_TOKEN = "UNKNOWN"

# Hold-out split defaults: seed text and the share of test rows in percent.
SPLIT_SEED = 42
TEST_PERCENT = 20

DEFAULT_MODEL_NAME = "randomForestModel"
