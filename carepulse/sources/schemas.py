"""Declared schemas of the clinic tables and their text-column limits.

Types are declared once here and never inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(8, 2)
RATE = T.DecimalType(5, 4)
MINUTES = T.DecimalType(5, 1)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PATIENT_RECORDS = _schema(
    ("patient_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("dob", T.DateType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("insurance", T.StringType()),
    ("preferred_channel", T.StringType()),
    ("registration_date", T.DateType()),
    ("active", T.StringType()),
)

APPOINTMENT_LOGS = _schema(
    ("appointment_id", T.StringType()),
    ("patient_id", T.StringType()),
    ("specialty", T.StringType()),
    ("appointment_date", T.DateType()),
    ("booking_date", T.DateType()),
    ("lead_days", T.IntegerType()),
    ("status", T.StringType()),
    ("consultation_fee", MONEY),
    ("revenue", MONEY),
    ("follow_up_needed", T.StringType()),
    ("channel_used", T.StringType()),
    ("reminder_sent", T.StringType()),
)

STAFF_PERFORMANCE = _schema(
    ("staff_id", T.StringType()),
    ("staff_name", T.StringType()),
    ("role", T.StringType()),
    ("week_start", T.DateType()),
    ("appointments_handled", T.IntegerType()),
    ("sla_met_rate", RATE),
    ("escalations", T.IntegerType()),
    ("followups_due", T.IntegerType()),
    ("followups_completed", T.IntegerType()),
    ("followup_rate", RATE),
    ("avg_handle_time_min", MINUTES),
)

OPERATIONAL_LOGS = _schema(
    ("appointment_id", T.StringType()),
    ("patient_id", T.StringType()),
    ("specialty", T.StringType()),
    ("appointment_date", T.DateType()),
    ("status", T.StringType()),
    ("revenue", MONEY),
    ("follow_up_needed", T.StringType()),
    ("source", T.StringType()),
    ("logged_at", T.TimestampType()),
)

CRM_EXPORTS = _schema(
    ("appointment_id", T.StringType()),
    ("patient_id", T.StringType()),
    ("specialty", T.StringType()),
    ("appointment_date", T.DateType()),
    ("status", T.StringType()),
    ("revenue", MONEY),
    ("source", T.StringType()),
    ("exported_at", T.TimestampType()),
)

FEE_SCHEDULE = _schema(
    ("specialty", T.StringType()),
    ("consultation_fee", MONEY),
)

SCHEMAS: dict[str, T.StructType] = {
    "patient_records": PATIENT_RECORDS,
    "appointment_logs": APPOINTMENT_LOGS,
    "staff_performance": STAFF_PERFORMANCE,
    "operational_logs": OPERATIONAL_LOGS,
    "crm_exports": CRM_EXPORTS,
    "fee_schedule": FEE_SCHEDULE,
}

#: Primary keys of the register and the appointment book.
PRIMARY_KEYS = {"patient_records": "patient_id", "appointment_logs": "appointment_id"}

#: Declared text-column limits in characters (the VARCHAR sizes of the clinic tables).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "patient_records": {
        "patient_id": 10, "first_name": 50, "last_name": 50, "gender": 10,
        "insurance": 5, "preferred_channel": 20, "active": 5,
    },
    "appointment_logs": {
        "appointment_id": 10, "patient_id": 10, "specialty": 50, "status": 20,
        "follow_up_needed": 5, "channel_used": 20, "reminder_sent": 5,
    },
    "staff_performance": {"staff_id": 10, "staff_name": 50, "role": 50},
}

#: The five inputs of the cleaning job, in load order.
RAW_TABLES = ("patient_records", "appointment_logs", "staff_performance", "crm_exports", "operational_logs")
