"""Feature extraction from decision payloads.

Payloads look like ``[{"name":"bureau_score","value":655},...]`` but are often truncated or otherwise malformed.
A JSON parser would lose every feature in such a payload, so features are extracted with regexes over the full text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    count_if,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    when,
)

from duebook import codes

# Value patterns. A token is the leading unquoted text of a value; a count is a complete unsigned integer.
_TOKEN_PATTERN = "(-[0-9]+|[A-Z|a-z|0-9]+)"
_COUNT_PATTERN = "([0-9]{1,9})[,}]"
_DEVICE_PATTERN = '"([0-9a-f]+)"'
_ANY_FEATURE_PATTERN = '"name":"([A-Za-z0-9_]+)","value":' + _TOKEN_PATTERN

VALUE_STATES = ("usable", "negative", "unreadable", "absent")


def _feature_prefix_pattern(feature: str) -> str:
    return f'"{re.escape(feature)}","value":'


def extract_feature_token(feature: str) -> Column:
    """Extract the feature's first token: ``1`` for ``1.5``, the string ``null`` for a null value, '' if no match."""
    return regexp_extract(
        "payload", _feature_prefix_pattern(feature) + _TOKEN_PATTERN, 1
    )


def parse_numeric_token(token: Column) -> Column:
    """Parse an integer token with an optional minus sign as a double. Any other token returns null."""
    return when(token.rlike("^-?[0-9]+$"), token.cast("double"))


def extract_feature_count(feature: str) -> Column:
    """Extract the feature's first unsigned integer value. Sentinels, decimals and quoted values return null."""
    # ``try_cast`` would raise and catch an exception for every payload without a match, which doubles the cost.
    return nullif(
        regexp_extract("payload", _feature_prefix_pattern(feature) + _COUNT_PATTERN, 1),
        lit(""),
    ).cast("int")


def extract_device_key() -> Column:
    """Extract the key of the requesting device, or '' if it is unknown."""
    return regexp_extract(
        "payload", _feature_prefix_pattern("device_key") + _DEVICE_PATTERN, 1
    )


def extract_all_features() -> Column:
    """Extract each feature that has a token, from ``"name"`` to the token, keeping payload order and duplicates."""
    return regexp_extract_all("payload", lit(_ANY_FEATURE_PATTERN), 0)


def extract_feature_entry(feature: str) -> Column:
    """Extract the feature's first key and enough of its value for ``classify_feature_entry``; '' if it is absent."""
    return regexp_extract(
        "payload", f"{_feature_prefix_pattern(feature)}(?:{_COUNT_PATTERN}|-[0-9])?", 0
    )


def classify_feature_entry(entry: Column) -> Column:
    """Classify the output of ``extract_feature_entry`` as one of ``VALUE_STATES``."""
    return (
        when(entry.isNull() | (entry == ""), "absent")
        .when(entry.endswith(":"), "unreadable")
        .when(entry.contains('":-'), "negative")
        .otherwise("usable")
    )


def band_lower_bound(value: Column, bands: Sequence[int] = codes.HIT_BANDS) -> Column:
    """Return the lower bound of the band containing ``value``, or null if it is below the first band."""
    return coalesce(*[when(value >= low, low) for low in reversed(bands)])


def band_counts(value: Column, bands: Sequence[int] = codes.HIT_BANDS) -> list[Column]:
    """Count the rows in each band, with aliases such as ``users_0``, ``users_1_3`` and ``users_10_plus``."""
    labels = [
        f"{low}" if high == low + 1 else f"{low}_{high - 1}"
        for low, high in zip(bands, bands[1:])
    ]
    labels.append(f"{bands[-1]}_plus")
    band = band_lower_bound(value, bands)
    return [
        count_if(band == low).alias(f"users_{label}")
        for low, label in zip(bands, labels)
    ]
