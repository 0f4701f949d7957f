"""Small tables sampled from edge-case values: ties, nulls, extremes and hard-to-parse text.

All names, ids and lines are synthetic test data, and the malformed values are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from claimloom.schemas import RECORD_FIELDS

TEXTS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    '\\"',
    "two\nlines",
    "dos\r\nline",
    "bare\rreturn",
    "#hash",
    "null",
    "診療所",
    "～",
    "😀" * 40,
    "x" * 5_000,
]
AMOUNTS = [
    Decimal(text)
    for text in """0 0.01 -0.01 0.02 1.01 1.02 -1.01 -1.02 799.96 800 1000 1000.01 5000 5000.01
    25000 25000.01 -250.55 9999999999.99 -9999999999.99""".split()
]
BAD_DATES = [
    "",
    "unknown",
    "2024",
    "2024-1-5",
    "2024-02-30",
    "2023-02-29",
    "2025-13-01",
    "0000-01-01",
    " 2024-01-05",
    "2024-01-5 ",
    "2024-01-05\n",
    "2024-01-05 10:00:00",
    "２０２４-01-05",
]
EXTREME_DATES = [date(1, 1, 1), date(1500, 6, 1), date(9999, 12, 31)]
CODES = [
    "I21",
    "S72.001",
    "Z99.999",
    "i21.0",
    "I21.",
    "S72.001A",
    "I21\n",
    "I٢١",
    "",
    None,
]
STATUSES = (
    ["Approved"] * 4
    + ["Denied"] * 4
    + ["Pending"] * 3
    + ["Resubmitted", "denied", "", None]
)
TURNAROUNDS = [-3, 0, 10, 11, 15, 16, 17, 20, 21, 31, 45, 46]
TYPES = ["Emergency", "Pharmacy", "Inpatient", "Outpatient", " Inpatient", None]

_FIRST_ID = 2**40


class _EdgeCaseGenerator(random.Random):
    def pick(self, *typical, odd=(None,), rate=0.15):
        return self.choice(odd if self.random() < rate else typical)

    def text(self, *typical):
        return self.pick(*typical, odd=[*TEXTS, None, None], rate=0.3)

    def key(self, count):
        """Return a foreign key to ``count`` rows, skewed to the first; may be null or unmatched."""
        valid_id = _FIRST_ID + self.choice(
            [0, self.randrange(count), self.randrange(count)]
        )
        return self.pick(valid_id, odd=[None, -7], rate=0.1)

    def time(self):
        """Return a timestamp near midnight or in a daylight saving time gap."""
        start = self.choice(
            [datetime(2024, 1, 1), datetime(2024, 3, 10, 2), datetime(2025, 2, 4)]
        )
        hours = self.choice([0, 1, 720])
        microseconds = self.choice([-1, 0, 0, 1])
        return start + timedelta(hours=hours, microseconds=microseconds)

    def dates(self):
        base_dates = [
            date(2023, 2, 28),
            date(2024, 2, 29),
            date(2024, 10, 31),
            date(2024, 12, 20),
        ]
        service_date = self.choice(base_dates) + timedelta(self.choice([0, 0, 1]))
        submission_date = service_date + timedelta(
            self.choice([-1, 0, 1, 1, 2, 3, 16, 17, 21, 36])
        )
        decision_date = submission_date + timedelta(self.choice(TURNAROUNDS))
        return {
            "service_date": self.pick(service_date, odd=EXTREME_DATES, rate=0.03),
            "submission_date": self.pick(
                submission_date, odd=EXTREME_DATES[:2], rate=0.03
            ),
            "decision_date": self.pick(
                decision_date, odd=[None] * 9 + EXTREME_DATES, rate=0.3
            ),
        }

    def outcome(self):
        return {
            "icd10_code": self.pick("I21", odd=CODES, rate=0.5),
            "claim_amount": self.choice(AMOUNTS),
            "approved_amount": self.pick(*AMOUNTS),
            "status": self.choice(STATUSES),
            "denial_reason": self.text("Not covered", "Filed late"),
            "claim_type": self.choice(TYPES),
        }

    def record(self):
        dates = {
            name: self.pick(day and day.isoformat(), odd=[*BAD_DATES, None], rate=0.1)
            for name, day in self.dates().items()
        }
        record = {
            "claim_id": self.pick(
                f"C{self.randrange(400)}", odd=["", "C0", None, *TEXTS[:5]]
            ),
            "patient_id": self.pick(
                "P1", "P2", "P1|V1", "P3", odd=["", None], rate=0.1
            ),
            "provider_id": self.pick("V1", "V1", "V1|V1", "<null>", odd=["", None]),
            "provider_name": self.text("North Clinic", "South Clinic"),
            "provider_specialty": self.text("Heart", "Bones", "No amounts"),
            "provider_state": self.text("QA"),
            "payer_id": self.pick("Y1", "Y2"),
            "payer_name": self.text("Example Mutual"),
            "payer_type": self.text("Private"),
            "diagnosis": self.text("Cough"),
            "diagnosis_category": self.text("Chest", "Skin"),
            **dates,
            **self.outcome(),
        }
        if record["provider_specialty"] == "No amounts" or self.random() < 0.15:
            record["claim_amount"] = None
        return record

    def claim(self):
        keys = {
            "patient_id": self.key(6),
            "provider_id": self.key(30),
            "payer_id": self.key(6),
        }
        return {**keys, **self.dates(), **self.outcome()}

    def line(self):
        record = self.record()
        edge_case_amounts = [
            "$310.40",
            "NaN",
            "1e3",
            "12345678901",
            "1.005",
            ".5",
            "5.",
            "+5",
            "-0",
            "007.5",
        ]
        record["approved_amount"] = self.pick(
            record["approved_amount"], odd=edge_case_amounts
        )
        fields = []
        for name in RECORD_FIELDS:
            text = "" if record[name] is None else str(record[name]).replace("\n", "￿")
            should_quote = "," in text or '"' in text or self.random() < 0.1
            fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
        line = ",".join(fields)
        malformed = [
            line[: self.randrange(len(line))],
            f"{line},",
            f'"{line}',
            f'x"{line}',
            "",
            " ",
        ]
        return self.pick(line, odd=[*malformed, ",".join(RECORD_FIELDS), "," * 19])


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for each input table, with ids far above those of regular tables."""
    rng = _EdgeCaseGenerator(seed)

    def make_rows(count, id_column, row_factory):
        return [
            {id_column: _FIRST_ID + offset, **row_factory()} for offset in range(count)
        ]

    def make_raw_claim():
        return {
            **rng.record(),
            "source_name": rng.text("fax") or "",
            "sent_at": nullable_timestamp(),
        }

    def nullable_timestamp():
        return rng.pick(rng.time())

    def make_change():
        operation = rng.pick(
            "INSERT", "UPDATE", "UPDATE", "DELETE", odd=["update", ""], rate=0.1
        )
        null_overrides = rng.pick(
            {}, odd=[{"claim_amount": None}, {"service_date": None}]
        )
        claim_id = rng.pick(rng.key(60) or -7, odd=[_FIRST_ID + 9_000])
        cdc_fields = {
            "operation": operation,
            "changed_at": rng.time(),
            "claim_id": claim_id,
        }
        status = rng.pick("Pending", odd=STATUSES, rate=0.4)
        return {**cdc_fields, **rng.claim(), "status": status, **null_overrides}

    def make_ticket():
        return {
            "claim_id": rng.key(60),
            "error_type": rng.text("Coding", "Signature"),
            "error_severity": rng.text("Critical", "Major", "Minor"),
            "detected_at": nullable_timestamp(),
            "resolved_at": nullable_timestamp(),
            "resolved_by": rng.text("agent"),
        }

    def make_patient():
        birth_dates = [
            date(2004, 2, 29),
            date(2013, 3, 1),
            date(2014, 3, 1),
            date(2024, 12, 21),
            None,
        ]
        attributes = {
            name: rng.text("X") for name in ("gender", "state", "insurance_type")
        }
        return {"date_of_birth": rng.choice(birth_dates), **attributes}

    def make_provider():
        name = rng.text(f"Clinic {rng.randrange(20)}") or ""
        specialty = rng.text("Heart")
        return {
            "provider_name": name,
            "specialty": specialty,
            "npi_number": rng.text("1"),
        }

    def make_payer():
        return {
            "payer_name": rng.text("Example Mutual") or "",
            "payer_type": rng.text("Private"),
        }

    def make_audit_entry():
        return {
            "operation": rng.text("INSERT"),
            "message": rng.text("done"),
            "record_count": 3,
        }

    changes = make_rows(300, "change_id", make_change)
    changes += rng.choices(changes, k=40)
    rng.shuffle(changes)
    file_names = [
        "a b+c%20.csv",
        "_hidden.csv",
        "Zürich=1.csv",
        "a.csv",
        "a.csv.gz",
        "a/b",
        "",
    ]
    lines = [
        ("header only.csv", 1, "anything"),
        ("a.csv", 1, ""),
        ("a/b.csv", 1, rng.line()),
    ]
    lines += [
        (rng.choice(file_names), line_no, rng.line()) for line_no in range(2, 250)
    ]
    return {
        "raw_claims": make_rows(600, "ingest_seq", make_raw_claim),
        "claim_file_lines": [
            {
                "line_id": _FIRST_ID + index,
                "file_name": name,
                "line_no": line_no,
                "line_text": text,
            }
            for index, (name, line_no, text) in enumerate(lines)
        ],
        "claims": make_rows(
            500, "claim_id", lambda: {**rng.claim(), "created_at": nullable_timestamp()}
        ),
        "claim_changes": changes,
        "claim_errors": make_rows(300, "error_id", make_ticket),
        "patients": make_rows(6, "patient_id", make_patient),
        "providers": make_rows(30, "provider_id", make_provider),
        "payers": make_rows(6, "payer_id", make_payer),
        "diagnosis_codes": [
            {
                "code_id": _FIRST_ID + index,
                "icd10_code": code,
                "category": rng.text("Chest"),
            }
            for index, code in enumerate(["i21.0", "I21.", "", "I21", "I21"])
        ],
        "claim_audit_log": make_rows(20, "log_id", make_audit_entry),
    }
