"""Schema definitions for the input tables.

Schemas are permissive and columns are matched by name: a table may omit declared columns, list them
in any order and include extra columns, which pass through as strings.
"""

ROW_ORDER = "row_ord"

# Maps the booking system's export headers to column names.
EXPORT_HEADERS = {
    "PatientId": "patient_id",
    "AppointmentID": "appointment_id",
    "Gender": "gender",
    "ScheduledDay": "scheduled_day",
    "AppointmentDay": "appointment_day",
    "Age": "age",
    "Neighbourhood": "neighbourhood",
    "Scholarship": "scholarship",
    "No-show": "no_show",
}

TIME_COLUMNS = ("scheduled_day", "appointment_day")

# ID columns that are declared as numeric but stay strings in a CSV table if any value is not an integer.
ID_COLUMNS = ("patient_id", "appointment_id", "plan_id", "campaign_id")

APPOINTMENTS_RAW = {
    "row_ord": "bigint",
    "patient_id": "bigint",
    "appointment_id": "bigint",
    "gender": "string",
    "scheduled_day": "string",
    "appointment_day": "string",
    "age": "int",
    "neighbourhood": "string",
    "scholarship": "int",
    "chronic_condition": "int",
    "known_allergy": "int",
    "mobility_level": "int",
    "reminder_sent": "int",
    "booking_note": "string",
    "no_show": "string",
}

ENRICHED_COLUMNS = {
    "clinic_id": "string",
    "clinic_name": "string",
    "clinic_tier": "string",
    "treatment_id": "string",
    "treatment_name": "string",
    "treatment_category": "string",
    "revenue_usd": "double",
    "acquisition_channel": "string",
    "is_first_visit": "boolean",
    "satisfaction_score": "double",
    "booking_lead_days": "int",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
}

APPOINTMENTS = {
    **APPOINTMENTS_RAW,
    **dict.fromkeys(TIME_COLUMNS, "timestamp_ntz"),
    **ENRICHED_COLUMNS,
    "loaded_on": "date",
}

# Day counts whose fractional values are truncated toward zero. Other integer columns require whole numbers.
TRUNCATED_COLUMNS = ("booking_lead_days",)

TABLES = {
    "appointments_raw": APPOINTMENTS_RAW,
    "appointments": APPOINTMENTS,
    "clinics": {
        "clinic_id": "string",
        "clinic_name": "string",
        "city": "string",
        "state": "string",
        "tier": "string",
        "opened_date": "string",
        "capacity_chairs": "int",
        "monthly_rent_usd": "int",
    },
    "treatments": {
        "treatment_id": "string",
        "treatment_name": "string",
        "category": "string",
        "base_price": "int",
        "duration_min": "int",
        "catalog_pos": "int",
    },
    "channels": {
        "channel": "string",
        "lead_share": "double",
        "consult_rate": "double",
        "close_rate": "double",
        "cost_per_lead": "double",
    },
    "choice_weights": {
        "weight_id": "bigint",
        "kind": "string",
        "segment": "string",
        "item": "string",
        "weight": "double",
    },
    "patients": {
        "patient_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "age": "int",
        "gender": "string",
        "clinic_id": "string",
        "city": "string",
        "state": "string",
        "acquisition_channel": "string",
        "first_visit_date": "date",
    },
    "visits": {
        "visit_id": "string",
        "patient_id": "string",
        "clinic_id": "string",
        "treatment_id": "string",
        "visit_date": "date",
        "revenue_usd": "double",
        "satisfaction": "int",
        "is_first_visit": "boolean",
    },
    "care_plans": {
        "plan_id": "bigint",
        "patient_id": "string",
        "treatment_id": "string",
        "start_date": "date",
        "gap_days": "array<int>",
    },
    "campaigns": {
        "campaign_id": "bigint",
        "clinic_id": "string",
        "start_date": "date",
        "end_date": "date",
        "base_leads": "int",
    },
    "marketing_funnel": {
        "campaign_id": "bigint",
        "yearmonth": "string",
        "clinic_id": "string",
        "channel": "string",
        "leads": "bigint",
        "consultations": "bigint",
        "new_patients": "bigint",
        "ad_spend_usd": "double",
    },
    "export_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "body": "string",
    },
}

# Maps table names to alternative file names.
TABLE_ALIASES = {"appointments": "appointments_enriched"}

# Maps every accepted alternative header to its declared column name.
HEADER_ALIASES = {**EXPORT_HEADERS, "month": "yearmonth"}


def get_schema_ddl(table_name: str) -> str:
    """Return a table's declared schema as a Spark DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLES[table_name].items()
    )
