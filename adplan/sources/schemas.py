"""Declared schemas of the input tables.

Readers check every stored table against these before any work starts, so a
missing column or a changed type fails at the boundary rather than deep inside
a model fit.
"""

from __future__ import annotations

from pyspark.sql import types as T

_SETUP_COMMON = [
    T.StructField("line_item_id", T.StringType()),
    T.StructField("advertiser_id", T.LongType()),
    T.StructField("camp_category", T.StringType()),
]

KW_TARGETING = T.StructType(
    _SETUP_COMMON
    + [
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("setup_at", T.TimestampType()),
    ]
)

SEG_TARGETING = T.StructType(
    _SETUP_COMMON
    + [
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("setup_at", T.TimestampType()),
    ]
)

KW_REACH = T.StructType(
    [
        T.StructField("keywords", T.StringType()),
        T.StructField("user_reach", T.LongType()),
        T.StructField("measured_at", T.TimestampType()),
    ]
)

SEG_REACH = T.StructType(
    [
        T.StructField("user_segment", T.StringType()),
        T.StructField("user_reach", T.LongType()),
        T.StructField("measured_at", T.TimestampType()),
    ]
)

PLAN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("line_item_id", T.StringType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("average_freq_cap", T.LongType()),
        T.StructField("number_of_impression", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

CAP_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("x", T.LongType()),
        T.StructField("y", T.LongType()),
    ]
)

PACING_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("x", T.LongType()),
        T.StructField("y", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "kw_targeting": KW_TARGETING,
    "seg_targeting": SEG_TARGETING,
    "kw_reach": KW_REACH,
    "seg_reach": SEG_REACH,
    "plan_requests": PLAN_REQUESTS,
    "cap_samples": CAP_SAMPLES,
    "pacing_samples": PACING_SAMPLES,
}
