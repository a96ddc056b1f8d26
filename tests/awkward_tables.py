"""Small input tables dense with edge cases. All people, addresses and files are synthetic.

One hot key accounts for a third of the rows, as does one group of duplicates. Values frequently tie, lie
on bucket boundaries, or fall outside the reporting period or in a DST gap, and any may be null.
"""

import random
from datetime import date, datetime, timedelta

NAN = float("nan")
CLINICS = ["C1", "C1", "C1", "C2", "C3", "Ç4", "c1", "C2 ", "unknown"]
TREATMENTS = ["T1", "T1", "T2", "T3", "T4", "T5", "T6", "t1", "unknown"]
CHANNELS = ["Search", "Search", "Flyer", "Café", " Search", "\uff5e", "\U0001f642"]
AMOUNTS = [
    0.0,
    0.01,
    75.0,
    100.0,
    100.0,
    100.0,
    130.0,
    130.01,
    74.99,
    1.01,
    1.02,
    -100.0,
    99999.99,
    NAN,
]
NOTES = [
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "return\r\nfeed",
    "lone\rreturn",
    "back\\slash\\",
    "# hash",
    '"',
    "予約",
]
ANSWERS = ["No", "No", "No", "Yes", "Yes", "yes", "Yes ", ""]
AGES = [-1, 0, 17, 18, 29, 30, 39, 40, 44, 45, 59, 60, 120, 121, 999]
TIME_TEXTS = [
    "",
    "unknown",
    "2023-02-30",
    "31/12/2023",
    "2023-1-5",
    "2023-04-01T24:00:00",
    " 2023-04-01",
    "2023-04-01Z",
]
NAMES = [
    "Ann",
    "ann ",
    "Anne",
    "Anna",
    "Nan",
    "Änn",
    "ÄNN",
    "An n",
    "A\U0001f642n",
    " ",
    "Bo",
]

RAW_HEADER = "PatientId,AppointmentID,Gender,ScheduledDay,AppointmentDay,Age,Neighbourhood,Scholarship,booking_note,No-show"
ENRICHED_HEADER = "AppointmentDay,ScheduledDay,No-show,is_first_visit,revenue_usd,satisfaction_score,booking_lead_days,Till"
RAW_BODIES = [
    f'{RAW_HEADER}\n1,2.0,F,2023-04-01 09:00:00,2023-04-02T00:00:00Z, 29 ,"Old, Quarter",1,"say ""hi""\n\nbye",Yes\n',
    (
        "\N{BYTE ORDER MARK}\r\n No-show ,Age,Age,age,a.b,\r\n\r\n"
        'No,3.7,5,6,7,8\r\nYes ,29.0\r\n1,2,3,4,5,6,7\r\n \r\n""\r\n"x\r\ny",-0'
    ),
    (
        f'{RAW_HEADER}\n9007199254740993,9223372036854775808,\\,2023-02-30,2023-04-01,2147483648,,+1,ends\\,""\n'
        '1e3,1.5e0," ",x,y,.0,z,1.,a\rb,No'
    ),
    "PatientId,booking_note\n" + "".join(f'{i},"line\n{i}"\n' for i in range(2500)),
    f"{RAW_HEADER}\n",
    "\n\n",
    "",
    None,
]
ENRICHED_BODIES = [
    (
        f"{ENRICHED_HEADER}\n2023-04-01,,Yes,TRUE, 1.5e2 ,4.5,-3.9,a\n"
        ',2023-04-01,yes,1,$310.00,NaN,1e10,b\n2023-04-01,,No, true,"1,240.50",12d,.5\n'
    ),
    f"{ENRICHED_HEADER}\n2023-04-01,,No,0,1,1,1,a\n2023-04-01,31/12/2023,No,0,1,1,1,a\nunknown,,No,0,1,1,1,a\n",
    f"{ENRICHED_HEADER}\nunknown,,No,0,1,1,1,a,overlong\n2023-03-12 02:30:00,,No,false,Infinity,0x10,2147483647.9,a\n",
    "Till\nonly\n",
]


def generate_edge_case_tables(seed=1, size=3000):
    rng = random.Random(seed)

    def choose_or_null(values):
        return None if rng.random() < 0.06 else rng.choice(values)

    days = [date(2021, 11, 1) + timedelta(days=rng.randrange(1200)) for _ in range(90)]
    days += [
        day + timedelta(days=gap)
        for day in days[:12]
        for gap in (7, 8, 27, 28, 90, 91, 364, 365)
    ]
    days += [
        date(2023, 3, 12),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 7, 1),
        date(2024, 12, 31),
    ] * 3
    time_offsets = [
        timedelta(minutes=m) for m in (0, 150, 540, 540, 570, 600, 1430)
    ] + [timedelta(minutes=600, microseconds=1)]
    timestamps = [
        datetime.combine(day, datetime.min.time()) + offset
        for day in days
        for offset in time_offsets
    ]
    log_patient_ids = [*range(-5, 300), 2**62, 2**62 + 1] + [7] * 170
    patient_ids = [f"p{i}" for i in range(400)] + ["p\uff5e", "p\U0001f642"]
    visit_patient_ids = patient_ids[20:] + ["stranger"] + ["p7"] * 220

    def make_booking(row_ord):
        return {
            "row_ord": row_ord,
            "patient_id": choose_or_null(log_patient_ids),
            "appointment_id": choose_or_null(
                [rng.randrange(size) * 5000, rng.randrange(size), 1]
            ),
            "gender": choose_or_null(["F", "F", "M", "f", ""]),
            "scheduled_day": choose_or_null(timestamps[:200]),
            "appointment_day": choose_or_null(
                [rng.choice(timestamps), rng.choice(timestamps), timestamps[2]]
            ),
            "age": choose_or_null(AGES),
            "neighbourhood": choose_or_null(NOTES),
            "scholarship": choose_or_null([0, 1, 2]),
            "chronic_condition": 1,
            "mobility_level": 3 if row_ord == -9 else None,
            "reminder_sent": choose_or_null([0, 1]),
            "booking_note": choose_or_null(NOTES),
            "no_show": choose_or_null(ANSWERS),
        }

    def make_appointment(row_ord):
        return make_booking(row_ord) | {
            "clinic_id": choose_or_null(CLINICS),
            "clinic_tier": choose_or_null(["premium", "standard", "ÉLITE spa", ""]),
            "treatment_id": choose_or_null(TREATMENTS),
            "treatment_category": choose_or_null(["face", "Face", "body"]),
            "revenue_usd": choose_or_null(AMOUNTS),
            "acquisition_channel": choose_or_null(CHANNELS),
            "is_first_visit": choose_or_null([True, False, False, False, False, False]),
            "satisfaction_score": choose_or_null([0.0, 1.0, 4.0, 4.5, 5.0, 10.0, NAN]),
            "booking_lead_days": choose_or_null([-1, 0, 1, 7, 8, 30, 31, 9999, 10000]),
            "first_name": choose_or_null(NAMES),
            "email": choose_or_null([None, None, "", "a@example.com", "b@example.com"]),
            "loaded_on": rng.choice(days),
        }

    def make_raw_appointment(row_ord):
        def make_timestamp_string():
            timestamp = rng.choice(timestamps)
            valid_strings = [
                f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
                f"{timestamp:%Y-%m-%d %H:%M:%S}",
                f"{timestamp:%Y-%m-%d}",
            ]
            return choose_or_null(valid_strings * 3 + [rng.choice(TIME_TEXTS)])

        return make_booking(row_ord) | {
            "scheduled_day": make_timestamp_string(),
            "appointment_day": make_timestamp_string(),
        }

    def make_patient(patient_id):
        return {
            "patient_id": patient_id,
            "first_name": choose_or_null(NAMES),
            "last_name": choose_or_null(NAMES),
            "email": choose_or_null(
                [
                    "none",
                    "",
                    f" Ü{rng.randrange(150)}@example.com",
                    f"ü{rng.randrange(150)}@EXAMPLE.com",
                ]
            ),
            "age": choose_or_null([30, 30, 31]),
            "clinic_id": choose_or_null(CLINICS),
            "acquisition_channel": choose_or_null(CHANNELS),
            "first_visit_date": choose_or_null(days),
        }

    def make_visit(index):
        return {
            "visit_id": f"v{index}",
            "patient_id": choose_or_null(visit_patient_ids),
            "clinic_id": choose_or_null(CLINICS),
            "treatment_id": choose_or_null(TREATMENTS),
            "visit_date": choose_or_null([rng.choice(days), rng.choice(days), days[0]]),
            "revenue_usd": choose_or_null(AMOUNTS),
            "satisfaction": choose_or_null([1, 4, 5]),
            "is_first_visit": choose_or_null([True, False]),
        }

    def make_care_plan(plan_id):
        gaps = [
            choose_or_null([-40, 0, 7, 14, 27, 90, 400])
            for _ in range(rng.randrange(7))
        ]
        plan = {
            "patient_id": choose_or_null(visit_patient_ids),
            "treatment_id": choose_or_null(TREATMENTS),
            "start_date": choose_or_null(days),
        }
        return {
            "plan_id": plan_id,
            "gap_days": choose_or_null([gaps] * 40 + [[0] * 250]),
            **plan,
        }

    def make_campaign(campaign_id):
        dates = {"start_date": choose_or_null(days), "end_date": choose_or_null(days)}
        return {
            "campaign_id": campaign_id,
            "clinic_id": choose_or_null(CLINICS),
            "base_leads": choose_or_null([-5, 0, 90, 100, 1000]),
            **dates,
        }

    def make_funnel_report():
        return {
            "campaign_id": choose_or_null([*range(45)] + [3] * 20),
            "yearmonth": choose_or_null(
                [f"{rng.choice(days):%Y-%m}"] * 20
                + ["2023-13", "2024/03", "2023-4", "2023-04 ", ""]
            ),
            "clinic_id": choose_or_null(CLINICS),
            "channel": choose_or_null(CHANNELS),
            **{
                stage: choose_or_null([-3, 0, 2, 10, 50])
                for stage in ("leads", "consultations", "new_patients")
            },
            "ad_spend_usd": choose_or_null(AMOUNTS),
        }

    row_ords = rng.sample(range(-9, 3 * size - 9, 3), size)
    visits = [make_visit(i) for i in range(size)]
    visits += [next(row for row in visits if None not in row.values())] * (
        size // 2
    ) + rng.sample(visits, 200)
    rng.shuffle(visits)
    reports = [make_funnel_report() for _ in range(size // 2)]
    files = [("raw", "csv", body) for body in RAW_BODIES] + [
        ("processed", "csv", body) for body in ENRICHED_BODIES
    ]
    files += [
        ("raw", extension, RAW_BODIES[0])
        for extension in ("CSV", "csv", "csv.tmp", "csv")
    ]
    choice_weights = {
        ("clinic", "all"): {"C2": 0, "C1": 5, "C3": 0, "Ç4": 2, "unknown": 1},
        ("treatment", "18-29"): {"T1": 0, "T2": 3, "T3": 1},
        ("treatment", "30-44"): {"T1": 2**31 - 1, "unknown": 2**31 - 1, "T3": 0},
        ("treatment", "45-59"): {"T1": 0},
        ("channel", "default"): {"Search": 1, "Flyer": 9},
        ("channel", "young_female"): {"Café": 1},
        ("first_name", "F"): {"Änn": 1, "Bea": 2},
        ("first_name", "other"): {"Bo": 1},
        ("last_name", "all"): {"O'Dell": 1, "Šik": 1},
        ("domain", "all"): {"Example.com": 1},
    }
    weight_entries = [
        (*key, *entry)
        for key, weights in choice_weights.items()
        for entry in weights.items()
    ]

    return {
        "appointments": [make_appointment(row_ord) for row_ord in row_ords],
        "appointments_raw": [make_raw_appointment(row_ord) for row_ord in row_ords],
        "patients": [make_patient(patient_id) for patient_id in patient_ids],
        "visits": visits,
        "care_plans": [make_care_plan(i) for i in range(300)],
        "campaigns": [make_campaign(i) for i in range(40)],
        "marketing_funnel": reports + reports[:100],
        "export_files": _rows(
            "file_id folder file_name body",
            *(
                (100 - i, folder, f"export {i}.{extension}", body)
                for i, (folder, extension, body) in enumerate(files)
            ),
        ),
        "choice_weights": _rows(
            "weight_id kind segment item weight",
            *((i, *entry) for i, entry in enumerate(weight_entries)),
        ),
        "clinics": _rows(
            "clinic_id clinic_name tier opened_date capacity_chairs monthly_rent_usd",
            ("C2", "Second", "premium", "2026-01-01", 0, 0),
            ("C1", 'First, "best"', "premium", "2019-03-15T10:00:00Z", 2, 1000),
            ("C3", None, None, "2019-02-30", None, None),
            ("Ç4", "Fourth", None, None, 1, 5),
            ("idle", "Idle", "éLITE spa", "spring", 1, 5),
            ("A0", "Unused", "standard", "2024-12-31", 1, 5),
        ),
        "treatments": _rows(
            "treatment_id treatment_name category base_price duration_min catalog_pos",
            ("T1", "One", "face", 100, 30, 2),
            ("T2", "Two, or\nthree", "face", 0, 60, 2),
            ("T3", "Crème", "Face", 333, 0, 1),
            ("T4", "Four", "body", 50, 2000, 9),
            ("T5", "Five", "body", 70, 15, 3),
            ("T6", "Six", "face", 80, 45, 1),
            ("never", "Never given", "hair", 10, 10, 7),
        ),
        "channels": _rows(
            "channel lead_share consult_rate close_rate cost_per_lead",
            ("Search", 0.2, 0.55, 0.68, 8.0),
            ("Flyer", 0.29, 0.1, 0.57, 0.0),
            ("Café", 0.07, 1.0, 0.3, 15.2),
            ("Unused", 0.0, 0.5, 0.5, 1.0),
        ),
    }


def make_null_tables():
    """Return tables with only their non-nullable columns populated."""
    non_nullable_columns = {
        "appointments": ("row_ord", "loaded_on"),
        "appointments_raw": ("row_ord",),
        "export_files": ("file_id", "folder", "file_name"),
        "clinics": ("clinic_id",),
        "patients": ("patient_id",),
        "visits": ("visit_id",),
        "care_plans": ("plan_id",),
        "campaigns": ("campaign_id",),
        "marketing_funnel": (),
    }
    tables = generate_edge_case_tables(size=200)
    for name, columns in non_nullable_columns.items():
        tables[name] = [
            {column: row[column] for column in columns} for row in tables[name]
        ]
    return tables


def _rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
