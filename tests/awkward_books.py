"""Small accounting datasets full of edge cases. All names and malformed values are synthetic.

Values are sampled from short lists, so ties, duplicates and nulls are common. The data is skewed:
a single account, line, upload, customer and invoice each make up over a third of their dataset.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

DATES = [
    *(
        "2025-01-05",
        "2025-1-5",
        "01/05/2025",
        "5/1/2025",
        "13/02/2025",
        "07/07/2025",
        "3-MAR-2025",
    ),
    *(
        "may 9, 2025",
        "Sep 9, 2025",
        "9 october 2025",
        "9 Nov 2025",
        "2025/12/31",
        "20251130",
    ),
    *(
        "2025-03-09 02:30:00",
        "2025-03-09 03:30:00",
        "2025-1-5 0:0:0",
        "\xa02025-12-01\t",
    ),
    *(
        "02/30/2025",
        "13/13/2025",
        "2025-03-09 25:00:00",
        "1/5/25",
        "soon",
        " ",
        "N/A",
        "",
        None,
    ),
]
AMOUNTS = [
    *(
        "100",
        "100.00",
        "$1,250.50",
        " 0 ",
        "0.00",
        "$0",
        "-$5",
        "1e3",
        "1.005",
        "-1.005",
        ".5",
    ),
    *(
        "£1 200.50",
        "€1.234,56",
        "$ +7",
        "(5)",
        "5-",
        "15d",
        "1e16",
        "٣",
        "\t",
        "nan",
        None,
        None,
    ),
]
CODES = [
    *("4000", "4000 ", "acc-4100", "0400", "5000", "5100.10", "rv-1"),
    *("misc", " ", "1.#IND", None),
]
TEXTS = [
    *(
        "fees",
        "FEES ",
        "o'neil-smith",
        "3rd a&b LLP",
        "après-vente",
        "振替entry",
        " N/A",
    ),
    *(
        '12" box, "large"',
        "back\\slash\\",
        "two\nlines",
        "#note",
        "\u3000",
        "NULL",
        "",
        None,
    ),
]
STATUSES = [
    "Open",
    "Open",
    "Overdue",
    "Partial",
    "Paid",
    "Paid",
    "Written Off",
    "open",
    "",
    None,
]
CUSTOMERS = [
    *(
        "Brambleton Mills",
        "Brambleton Mills Ltd.",
        "brambleton-mills",
        "Bramblton Mills",
    ),
    *(
        "Bramblton Mill",
        "Ölmer Tools",
        "Olmer Tools LLC",
        "Ltd",
        "Ltd Inc",
        "Abcdefg",
        "Abcdefgh",
    ),
    *("Zed", "zed", "???", "", "𝒜lpha", "\ufffdlpha", None),
]
TRANSACTION_IDS = [
    *(
        f"TXN-{number}"
        for number in (0, 1, 2, 5, 62, 63, 64, 65, 127, 130, 4096, 10**18 - 1)
    ),
    *("TXN-0005", " TXN-7", "txn-8", "TXN-9\n", f"TXN-{10**18}", "MANUAL", "", None),
]
LEDGER_HEADERS = [
    ["Posting Date", "Acct No.", "Paid Out", "Paid In", "Account Name", "Branch"],
    ["When", "Nominal", "Dr", "Cr", "Title", "Title"],
    ["date", "code", None, "amount cr", "", "dept"],
    [],
]
INVOICE_HEADERS = [
    ["Issue Date", "Client", "Gross", "Received", "Stage"],
    ["Raised", "Party", "Total"],
    [],
    None,
]
MALFORMED_RECORDS = [
    "",
    " \t",
    '"open',
    '"a"b,c',
    'a,"b""',
    ",,,,,,,,",
    ",",
    '""',
    'a"b,4000',
]


def generate_edge_case_datasets(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every dataset, keyed by dataset name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_date(start: date, num_days: int) -> date:
        return start + timedelta(days=rng.randrange(num_days))

    def random_timestamp(start: date, num_days: int) -> datetime:
        return datetime.fromisoformat(
            f"{random_date(start, num_days)} {pick(['00:00:00', '23:59:59'])}"
        )

    def random_amount(*choices: str) -> Decimal:
        return Decimal(pick(choices))

    def make_skewed_rows(count: int, hot_row: dict, **pools: list) -> list[dict]:
        rows = [
            {name: pick(pool) for name, pool in pools.items()} for _ in range(count)
        ]
        return rng.sample(
            rows + rows[: count // 5] + [hot_row] * count, k=2 * count + count // 5
        )

    def add_ids(id_column: str, rows: list[dict], step: int = 1) -> list[dict]:
        return [
            {**row, id_column: (index - 3) * step} for index, row in enumerate(rows)
        ]

    def make_posting(is_hot: bool) -> dict:
        amounts = [
            random_amount("0", "0", "0", "-20", "3"),
            random_amount("0", "50", "50", "51.01", "70", "90000"),
        ]
        debit, credit = rng.sample(
            [Decimal(0), Decimal(50)] if is_hot else amounts, k=2
        )
        return {
            "posting_date": random_date(
                pick([date(2024, 1, 1), date(2024, 12, 1)]), 270
            ),
            "transaction_id": pick(TRANSACTION_IDS),
            "account_code": (
                "4000"
                if is_hot
                else pick(["4100", "5000", "5000", "0400", "5", " 4000"])
            ),
            "account_name": pick(TEXTS),
            "description": pick(["Rent", "Rent", None, pick(TEXTS)]),
            "debit": debit,
            "credit": credit,
            "department": None if is_hot else pick(["Sales", "sales", "", None]),
            "notes": pick(TEXTS),
        }

    def make_invoice(is_hot: bool, num_invoices: int) -> dict:
        invoice_numbers = [None, "", *map("I-{}".format, range(num_invoices))]
        return {
            "invoice_date": random_date(date(2025, 9, 25), 120),
            "invoice_number": "I-0" if is_hot else pick(invoice_numbers),
            "customer_name": pick([CUSTOMERS[0], pick(CUSTOMERS)]),
            "amount_due": random_amount("100", "100", "5000", "-40", "0"),
            "amount_paid": random_amount("0", "0", "40.50", "100", "120"),
            "due_date": pick([None, random_date(date(2025, 9, 25), 120)]),
            "status": pick(STATUSES),
            "notes": pick(TEXTS),
        }

    def make_upload(upload_id: int) -> dict:
        ledger_overrides = {
            "debit": "Dr",
            "credit": "Cr",
            "account_name": "Title",
            "department": "",
        }
        revenue_choices = [[], [None], ["RV-1", None], ["4000", "4000"]]
        return {
            "upload_id": upload_id,
            "uploaded_at": random_timestamp(date(2025, 10, 1), 90),
            "gl_headers": LEDGER_HEADERS[upload_id % 4],
            "gl_overrides": pick([None, {}, ledger_overrides]) if upload_id else None,
            "ar_headers": INVOICE_HEADERS[upload_id // 4 % 4],
            "ar_overrides": pick(
                [None, {"status": ""}, {"customer_name": "No Such Header"}]
            ),
            "revenue_codes": pick(revenue_choices) if upload_id else CODES,
            "expense_codes": pick([[], ["4000", "5000", None]]),
        }

    def make_upload_line(is_hot: bool) -> dict:
        file_kind = pick(["gl", "gl", "gl", "ar", "ar", "GL"])
        pools = [DATES, CODES, AMOUNTS, AMOUNTS, TEXTS, TEXTS]
        if file_kind == "ar":
            pools = [DATES, CUSTOMERS, AMOUNTS, AMOUNTS, STATUSES]
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        writer.writerow([pick(pool) for pool in pools[: pick([3, 6, 6])]])
        csv_text = (
            pick(MALFORMED_RECORDS) if rng.random() < 0.1 else buffer.getvalue()[:-2]
        )
        upload_id = 0 if is_hot else rng.randrange(2, 34)
        return {"upload_id": upload_id, "file_kind": file_kind, "csv_text": csv_text}

    ledger_lines = make_skewed_rows(
        400,
        {
            "posting_date": "02/03/2025",
            "transaction_id": "TXN-3",
            "account_code": "4000",
        },
        posting_date=DATES,
        transaction_id=TRANSACTION_IDS,
        account_code=CODES,
        **dict.fromkeys(["account_name", "description", "department", "notes"], TEXTS),
        **dict.fromkeys(["debit", "credit"], AMOUNTS),
    )
    blank_line = dict.fromkeys(["posting_date", "account_code", "debit", "credit"], " ")
    ledger_lines += 2 * [{}, blank_line]
    invoice_lines = make_skewed_rows(
        300,
        {},
        **dict.fromkeys(["invoice_date", "due_date"], DATES),
        **dict.fromkeys(["invoice_number", "notes"], TEXTS),
        **dict.fromkeys(["amount_due", "amount_paid"], AMOUNTS),
        customer_name=[*CUSTOMERS, " "],
        status=STATUSES,
    )
    nominal_lines = make_skewed_rows(
        400,
        {
            "entry_date": "2025-03-09 02:30:00",
            "nominal_code": "rv-1",
            "receipt_value": "£9",
        },
        entry_date=DATES,
        nominal_code=CODES,
        **dict.fromkeys(["voucher", "nominal_name", "narrative", "branch"], TEXTS),
        **dict.fromkeys(["charge_value", "receipt_value"], AMOUNTS),
    )
    nominal_lines.append(
        {
            "entry_date": "2025-03-09 03:30:00",
            "nominal_code": "rv-1",
            "receipt_value": "£9",
        }
    )
    updates = add_ids(
        "update_id",
        [
            {
                **make_invoice(index % 5 < 2, 90),
                "exported_at": random_timestamp(date(2025, 12, 25), 200),
            }
            for index in range(400)
        ],
    )
    categories = [
        ("RV-1", "revenue"),
        ("4000", "revenue"),
        ("4000", "expense"),
        ("", "expense"),
    ]
    return {
        "gl_export": add_ids(
            "line_id",
            [
                {**line, "received_at": random_timestamp(date(2025, 10, 25), 75)}
                for line in ledger_lines
            ],
            step=3**21,
        ),
        "manual_export": add_ids("line_id", ledger_lines),
        "gl_file": add_ids(
            "piece_id", [{"content": f"{text}\n"} for text in MALFORMED_RECORDS]
        ),
        "ar_export": add_ids("line_id", invoice_lines, step=1000),
        "nominal_export": add_ids("line_id", nominal_lines),
        "debtors_export": make_skewed_rows(
            300,
            {"issue_date": "2025-12-01", "gross_value": "1 000 €", "stage": "open"},
            **dict.fromkeys(["maturity_date", "issue_date"], DATES),
            **dict.fromkeys(["gross_value", "settled_value"], AMOUNTS),
            doc_ref=TEXTS,
            party_name=[*CUSTOMERS[:8], " ", None],
            stage=STATUSES,
        ),
        "account_categories": [
            {"account_code": code, "category": category}
            for code, category in categories
        ],
        "uploads": [make_upload(upload_id) for upload_id in range(32)],
        "upload_lines": add_ids(
            "line_id", [make_upload_line(n % 2 == 0) for n in range(1200)]
        ),
        "gl_postings": add_ids(
            "posting_id", [make_posting(n % 5 < 2) for n in range(1500)]
        ),
        "ar_invoices": add_ids(
            "invoice_id", [make_invoice(n % 5 < 2, 60) for n in range(400)]
        ),
        "ar_updates": updates + updates[::7],
    }
