"""Delivering a report: optional original headings, Parquet or CSV, never over existing data.

The clinic's staff read the five reports under their Chinese headings. The jobs use English
column names; `with_headings` renames a report's columns back to the headings below, leaving
columns that have none (English in the original too) as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Original report headings, by report and English column name.
REPORT_HEADINGS: dict[str, dict[str, str]] = {
    "medication_history": {
        "branch_name": "診所名", "doctor": "醫師", "client_name": "姓名",
        "dispensed_at": "出庫時間", "returned": "退藥註記", "single_amount": "次量",
        "frequency": "頻率", "days": "天數", "medicine_amount": "發藥量",
        "client_id": "客戶ID", "user_id": "專家ID", "order_date": "訂單日期", "total": "總金額",
    },
    "order_revenue_detail": {
        "order_id": "訂單ID", "created_at_text": "訂單建立時間", "branch_name": "分店名稱",
        "serial_number": "訂單編號", "order_type_label": "訂單類別", "client_name": "客戶名稱",
        "booking_name": "預約名稱", "visit_time": "預約日期", "doctor": "負責醫師",
        "lead_dietitian": "主營養師", "intake_dietitian": "前諮營養師",
        "health_secretary": "健康秘書", "seller_id": "銷售員工ID", "seller_name": "銷售員工姓名",
        "category": "會計類別", "is_offset": "折抵商品", "amount": "金額",
        "attributed_at_text": "分潤時間", "items": "商品項目", "visit_purpose": "預約來訪目的",
        "therapy_stage": "預約療程階段",
    },
    "measurement_timeline": {
        "dispensed_at": "出庫時間", "returned": "退藥註記", "single_amount": "次量",
        "frequency": "頻率", "days": "天數", "medicine_amount": "發藥量",
        "client_id": "客戶ID", "user_id": "專家ID", "order_date": "訂單日期", "total": "總金額",
        "body_date": "ib_date", "lab_date": "sb_date",
    },
    "first_visit_conversion": {
        "branch_name": "診所", "doctor": "醫師", "first_visits": "初診人數",
        "lab_clients": "初診檢驗人數", "consult_clients": "初診門診人數",
        "package_clients": "初診購買套裝人數", "package_rate": "初診套裝轉單率",
        "followup_buyers": "回診購買套裝人數", "after_lab_buyers": "檢驗後購買套裝人數",
        "after_lab_rate": "檢驗後套裝轉單率", "after_consult_rate": "門診套裝轉單率",
        "overall_rate": "總初套轉單率", "no_shows": "預約沒報到人數",
    },
    "renewal_retention": {
        "doctor": "醫師", "initials": "初套人數",
        "renewals_1": "第一次續套人數", "rate_1": "第一次續約率",
        "renewals_2": "第二次續套人數", "rate_2": "第二次續約率",
        "renewals_3": "第三次續套人數", "rate_3": "第三次續約率",
        "renewals_4": "第四次續套人數", "rate_4": "第四次續約率",
        "renewals_5": "第五次續套人數", "rate_5": "第五次續約率",
        "renewals_6": "第六次續套人數", "rate_6": "第六次續約率",
    },
}


def with_headings(df: DataFrame, report: str) -> DataFrame:
    """Rename `report`'s columns to their original headings (unknown columns stay as they are)."""
    headings = REPORT_HEADINGS[report]
    return df.withColumnsRenamed({c: headings[c] for c in df.columns if c in headings})


def write_report(df: DataFrame, path: str, report: str | None = None,
                 fmt: str = "parquet") -> None:
    """Write a report to `path`, which must not exist yet, as Parquet or CSV with a header.

    With `report` given, columns carry that report's original headings. The write keeps the
    report's row order only where the report itself is sorted.
    """
    out = with_headings(df, report) if report else df
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
