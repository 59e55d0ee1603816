"""Declared schemas of the clinic tables.

Reading with a declared schema keeps types stable (money as decimal(18,2), doses as
decimal(18,6), zoneless UTC timestamps as timestamp_ntz) whatever the file writer chose, and
lets Spark prune columns without inferring anything from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 6)
TS = T.TimestampNTZType()


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, S, D, B = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "branches": _s(("id", L), ("org_id", L), ("name", S)),
    "staff": _s(("id", L), ("first_name", S), ("last_name", S), ("nick_name", S), ("real_name", S)),
    "products": _s(
        ("id", L), ("name", S), ("productable_type", S), ("productable_id", L),
        ("therapy_code", S), ("category_group", S), ("category_name", S),
    ),
    "members": _s(("id", L), ("updated_at", TS), ("name", S), ("org_id", L), ("profile_name", S)),
    "visits": _s(
        ("id", L), ("client_id", L), ("branch_id", L), ("date", D), ("time", TS),
        ("created_at", TS), ("state", I), ("title", S), ("provider_name", S),
        ("service_name", S), ("data", S),
    ),
    "clinic_orders": _s(
        ("id", L), ("parent_id", L), ("client_id", L), ("user_id", L), ("branch_id", L),
        ("order_date", D), ("created_at", TS), ("state", I), ("serial_number", S),
        ("order_type", S), ("total", MONEY), ("subtotal", MONEY), ("data", S),
    ),
    "order_lines": _s(
        ("id", L), ("order_id", L), ("parent_id", L), ("product_id", L), ("user_id", L),
        ("product_name", S), ("quantity", QTY), ("subtotal", MONEY),
        ("discounted_amount", MONEY), ("data", S),
        ("payments", T.ArrayType(_s(("amount", MONEY), ("created_at", TS)))),
    ),
    "bills": _s(
        ("id", L), ("order_id", L), ("total_amount", MONEY), ("paid_amount", MONEY),
        ("returns", T.ArrayType(MONEY)),
        ("allowances", T.ArrayType(_s(
            ("allowance_id", L), ("description", S), ("order_line_id", L),
            ("amount", MONEY), ("line_description", S),
        ))),
    ),
    "bill_transactions": _s(
        ("detail_id", L), ("payment_id", L), ("bill_id", L), ("transaction_type", I),
        ("paid_at", TS), ("method_id", L), ("method", S), ("amount", MONEY),
        ("created_at", TS),
    ),
    "dispensings": _s(
        ("outgoing_id", L), ("created_at", TS), ("returned", B), ("medicine_id", L),
        ("medicine_branch_id", L), ("english_name", S), ("chinese_name", S),
        ("minimum_unit", S), ("package_amount", QTY), ("dispensation_item_id", L),
        ("dispensation_order_id", L), ("order_id", L), ("single_amount", QTY),
        ("frequency", S), ("days", QTY), ("medicine_amount", QTY),
    ),
    "measurements": _s(
        ("id", L), ("member_id", L), ("provider", S), ("date", D), ("data", S),
        ("created_at", TS),
    ),
    "class_enrolments": _s(
        ("enrolment_id", L), ("client_id", L), ("group_class_id", L), ("name", S),
        ("aasm_state", S), ("started_at", TS), ("finished_at", TS),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)
