"""Schemas for the warehouse's inputs, topics and summary tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(20, 2)
MONEY_TOTAL = DecimalType(38, 2)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Return `schema` with only the given fields; use 'outer.inner' to select a nested field."""
    selected_fields = {}
    for field in schema:
        nested_paths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif nested_paths:
            selected_fields[field.name] = prune_schema(field.dataType, *nested_paths)
    return build_struct(**selected_fields)


def _fields_of_type(kind: DataType, names: str) -> dict[str, DataType]:
    return dict.fromkeys(names.split(), kind)


RAW_MESSAGE = build_struct(seq=LONG, received_at=TIMESTAMP, message=TEXT)
REJECTED = build_struct(seq=LONG, verdict=TEXT, message=TEXT)

RULE_CHANGE = build_struct(
    seq=LONG,
    **_fields_of_type(TEXT, "op source_table operate_type"),
    **_fields_of_type(TEXT, "sink_type sink_table sink_columns sink_pk sink_extend"),
    received_at=TIMESTAMP,
)
ROUTED_CHANGE = build_struct(
    seq=LONG,
    **_fields_of_type(TEXT, "sink_type sink_table sink_columns sink_pk fields payload"),
)

_COMMON_FIELDS = _fields_of_type(TEXT, "ar ba ch is_new md mid os uid vc")
_DISPLAY_FIELDS = {
    **_fields_of_type(TEXT, "display_type item item_type"),
    **_fields_of_type(INT, "display_order pos_id"),
}

START_EVENT = build_struct(seq=LONG, common=build_struct(**_COMMON_FIELDS), ts=LONG)
PAGE_EVENT = build_struct(
    seq=LONG,
    common=build_struct(**_COMMON_FIELDS),
    page=build_struct(page_id=TEXT, last_page_id=TEXT, item=TEXT, during_time=LONG),
    displays=ArrayType(build_struct(**_DISPLAY_FIELDS)),
    ts=LONG,
)
DISPLAY_EVENT = build_struct(
    seq=LONG, slot=INT, **_DISPLAY_FIELDS, ts=LONG, page_id=TEXT, **_COMMON_FIELDS
)

_ORDER_AMOUNT_FIELDS = _fields_of_type(
    MONEY,
    "total_amount activity_reduce_amount coupon_reduce_amount original_total_amount feight_fee",
)

ORDER = build_struct(
    id=LONG,
    province_id=LONG,
    order_status=TEXT,
    user_id=LONG,
    **_ORDER_AMOUNT_FIELDS,
    **_fields_of_type(TEXT, "expire_time create_time operate_time"),
)
ORDER_LINE = build_struct(
    **_fields_of_type(LONG, "id order_id sku_id"),
    order_price=MONEY,
    sku_num=LONG,
    sku_name=TEXT,
    create_time=TEXT,
    **_fields_of_type(
        MONEY, "split_total_amount split_activity_amount split_coupon_amount"
    ),
)
PAYMENT = build_struct(
    **_fields_of_type(LONG, "id order_id user_id"),
    total_amount=MONEY,
    **_fields_of_type(TEXT, "subject payment_type create_time callback_time"),
)
SKU_ACTION = build_struct(
    id=LONG,
    topic=TEXT,
    **_fields_of_type(LONG, "user_id sku_id sku_num order_id"),
    refund_amount=MONEY,
    appraise=TEXT,
    create_time=TEXT,
)

USER = build_struct(id=LONG, gender=TEXT, birthday=TEXT)
SKU = build_struct(
    id=LONG,
    sku_name=TEXT,
    price=MONEY,
    **_fields_of_type(LONG, "spu_id tm_id category3_id"),
)
BASE_DIMENSION = build_struct(
    id=LONG, **_fields_of_type(TEXT, "dim name area_code iso_code iso_3166_2")
)
WORD = build_struct(word=TEXT)

_WIDE_LINE_FIELDS = {
    **_fields_of_type(LONG, "detail_id order_id sku_id"),
    "order_price": MONEY,
    "sku_num": LONG,
    "sku_name": TEXT,
    "province_id": LONG,
    "order_status": TEXT,
    "user_id": LONG,
    **_ORDER_AMOUNT_FIELDS,
    **_fields_of_type(
        MONEY,
        "split_feight_fee split_activity_amount split_coupon_amount split_total_amount",
    ),
}
_WIDE_ATTRIBUTE_FIELDS = {
    **_fields_of_type(
        TEXT, "province_name province_area_code province_iso_code province_3166_2_code"
    ),
    "user_age": INT,
    "user_gender": TEXT,
    **_fields_of_type(LONG, "spu_id tm_id category3_id"),
    **_fields_of_type(TEXT, "spu_name tm_name category3_name"),
}

ORDER_WIDE = build_struct(
    **_WIDE_LINE_FIELDS,
    **_fields_of_type(
        TEXT, "expire_time create_time operate_time create_date create_hour"
    ),
    **_WIDE_ATTRIBUTE_FIELDS,
)
PAYMENT_WIDE = build_struct(
    payment_id=LONG,
    **_fields_of_type(TEXT, "subject payment_type payment_create_time callback_time"),
    **_WIDE_LINE_FIELDS,
    order_create_time=TEXT,
    **_WIDE_ATTRIBUTE_FIELDS,
)

VISITOR_STATS = build_struct(
    **_fields_of_type(TEXT, "stt edt vc ch ar is_new"),
    **_fields_of_type(LONG, "uv_ct pv_ct sv_ct uj_ct dur_sum ts"),
)
PRODUCT_MEASURES = {
    **_fields_of_type(LONG, "display_ct click_ct favor_ct cart_ct order_sku_num"),
    "order_amount": MONEY_TOTAL,
    "order_ct": LONG,
    "payment_amount": MONEY_TOTAL,
    "paid_order_ct": LONG,
    "refund_order_ct": LONG,
    "refund_amount": MONEY_TOTAL,
    "comment_ct": LONG,
    "good_comment_ct": LONG,
}
PRODUCT_STATS = build_struct(
    stt=TEXT,
    edt=TEXT,
    sku_id=LONG,
    sku_name=TEXT,
    sku_price=MONEY,
    spu_id=LONG,
    spu_name=TEXT,
    tm_id=LONG,
    tm_name=TEXT,
    category3_id=LONG,
    category3_name=TEXT,
    **PRODUCT_MEASURES,
    ts=LONG,
)
PROVINCE_STATS = build_struct(
    stt=TEXT,
    edt=TEXT,
    province_id=LONG,
    **_fields_of_type(TEXT, "province_name area_code iso_code iso_3166_2"),
    order_amount=MONEY_TOTAL,
    order_count=LONG,
    ts=LONG,
)
KEYWORD_STATS = build_struct(
    **_fields_of_type(TEXT, "stt edt keyword source"), ct=LONG, ts=LONG
)
