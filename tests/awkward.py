"""Random input tables covering edge cases: nulls, ties, duplicates, skewed keys, unusual formats and malformed JSON.

All names, amounts and corrupted strings are synthetic test data.
"""

import datetime
import json
import random
from urllib.parse import quote_plus

# Start of the daylight saving time gap in New York: this local hour does not exist there.
START = datetime.datetime(2025, 3, 9, 2)
NEW_YEAR = datetime.date(2026, 1, 1)

VENDORS = [
    *["Northwind Power GmbH"] * 6,
    *[
        "Northwind Power",
        "NORTHWIND  POWER Ltd.",
        "Nortwind Power",
        "Nortwind Powr",
        "Nortwind Pöwr AG",
    ],
    *[
        "Kröl & Nok",
        "Krol Nok",
        "Abcdefg",
        "Abcdefgh",
        "Abcdefgx",
        "𝐀bcdefgh",
        "GmbH",
        "Ltd",
        "",
        " ",
        "Unknown",
    ],
    *[
        'Comma, "Quote"\nand break',
        "back\\slash\r",
        "電力\u3000会社",
        "￠ cents",
        "😀 Energy",
    ],
]
NUMBERS = [
    *["N/A"] * 8,
    "N-A",
    "A B",
    "A_B",
    "007",
    " 007",
    "x/2023/1",
    *[f"R-{number}" for number in range(14)],
]
PERIODS = [
    *[f"2024-{month:02d}" for month in (1, 6, 7, 8, 10, 11, 12)],
    *[
        "2025-01",
        "2025-02",
        "2025-06",
        "2025-07",
        "2024-13",
        "0000-00",
        "0000-01",
        "2024-07\n",
        "Q3 2024",
        "",
        None,
    ],
]
CURRENCIES = ["EUR", "EUR", "EUR", "USD", "NOK", "GBP", "JPY", "eur", "€", "", None]
DATES = [
    *map(
        datetime.date.fromisoformat,
        ["2024-07-31", "2025-08-01", "2025-12-02", "1500-01-01"],
    ),
    None,
]
AMOUNTS = [
    100.0,
    100.0,
    100.0,
    0.0,
    0.285,
    1.005,
    2.675,
    0.1,
    0.2,
    49999.99,
    50000.0,
    1234567.89,
    -12.5,
    None,
]
PUES = [1.2, 1.3, 1.30005, 1.5, 1.5001, 1.0, 0.9, 0.0, None]
FILES = [
    *["raw/invoices/invoice.pdf"] * 5,
    *[
        "raw/invoices/a b+c.PNG",
        "raw/invoices/März 100%.jpeg",
        "raw/invoices/plain",
        "raw/invoices/v1.2/scan",
    ],
    *[
        "raw/invoices/x.",
        "raw/invoices/x.pdf ",
        "raw/invoices/x.pdf\n",
        "raw/invoices/.jpg",
        "Raw/invoices/y.pdf",
    ],
]

# JSON values are kept as raw text to control number formatting and allow duplicate keys.
JSON_EDGE_CASES = ["null", "true", "false", '""', '" \\t"', "17"]
JSON_AMOUNTS = [
    *[
        "100",
        "1250.5",
        "0",
        "-0.0",
        "-5",
        "1e3",
        "0.5",
        "1.0",
        "1.25",
        "0.92",
        "0.125",
        "[5]",
        '{"a": 1, "a": 2}',
    ],
    *map(
        json.dumps,
        [
            "$1,250.00",
            "1.250,00 €",
            "1.234.567,89",
            "740,00",
            "1e4",
            ".5",
            "12.",
            "12-3",
            "1.2.3",
        ],
    ),
    *map(
        json.dumps,
        [
            "-",
            ".",
            "n/a",
            "-12.50",
            "12.50",
            "CHF 94'859.00",
            "١٢",
            "1.250,00,5",
            "+3",
            " 7",
        ],
    ),
]
DATE_STRINGS = [
    *[
        "2025-02-28",
        "2025-02-30",
        "0000-01-01",
        "2024-9-5",
        "03/04/2024",
        "11/25/2024",
        "31/04/2024",
        "04/31/2024",
    ],
    *[
        "5-6-2024",
        "15.08.2024",
        "MAY 3, 2024",
        "3\u00a0 sep\t2024",
        "Sept 5, 2024",
        "31. Oktober 2024",
        "2024/2/29",
    ],
    *[
        "2023/2/29",
        "1/2/69",
        "1/2/68",
        "2/29/00",
        "13/13/24",
        " 2025-01-01\n",
        "1/1/0000",
        "1/1/0099",
        "1/1/20245",
    ],
]
PERIOD_STRINGS = [
    *[
        "2024-09",
        "2025-13",
        "2024-02-31",
        "2024-9",
        "2024-0",
        "September  2024",
        "sep 2025",
        "9/2024",
        "13/2024",
    ],
    *[
        "09-2024",
        "Oktober 2025",
        "01 Sep 2024 – 30 Sep 2024",
        "31/01/2025 TO 28/02/2025",
        "2025-02-30 to 2025-03-01",
    ],
]
RESPONSE_TEMPLATES = [
    *["@"] * 22,
    *[
        "```json\n@\n```",
        "Here: ```@``` and ```[]```",
        "```JSON @```",
        "Sure! @ Done.",
        "\u3000@\u00a0",
        "``` @",
    ],
    *[
        "@ @",
        "@,@",
        "```@] x```",
        "```@,1```",
        "```[@]```",
        "[@]",
        "``````",
        "} no {",
        "42",
        "null",
        "",
    ],
]
MALFORMED_JSON = [
    *['{"a": 1,}', "{'a': 1}", '{"a": NaN}', '{"a": "x\ny"}', '{"a": 01}', '{"a": 1'],
    *["{/**/}", "\ufeff{}", "[]", ""],
]
NOTES = [
    *[
        "Net 30",
        "net45",
        "NET\u00a0 7 days",
        "Cabinet 12, Net 60",
        "Net 1250",
        "𝐀net 5",
        "Net 0",
        "Net 31",
    ],
    *["Not  yet\npaid", "Prepaid", "PAID"],
    *[
        "Was overdue, now paid in full",
        "Balance due: 0.00",
        "Balance: 0.50, please pay",
        "",
        None,
    ],
    *["Balance: 0,00.", "unpaid and overdue", "épaid", "Payment received. Net 90"],
]
PAGE_LINES = [
    *[
        "Main St 1, 8000 Zürich, Schweiz",
        "x, 123 , UK",
        "uk",
        "Road 2, Oslo, Nowhere",
        "",
        " \u00a0",
        "From: Acme",
    ],
    *[
        "Total: €1.250,00",
        "TOTAL (incl. tax): $99",
        "Total:",
        "Total Due\u00a0: Fr 12.50",
        "Total Due: -4",
    ],
    *[
        "Subtotal: 80",
        "VAT (19%): n/a",
        "VAT: 19",
        "Due Date: 1/1/2025",
        "PUE: 0.9 | PUE Cap: 1.4",
        "Ref: A: 1",
    ],
    *[
        "Ref (a:b): c",
        "Frühling",
        "xCHF 5",
        "¥ or £",
        "Usage: 1,000 kWh",
        "Rate: 0.125",
        "no caption",
        "𝐀Fr",
    ],
]


def tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate all input tables, with roughly ``size`` rows in the larger ones."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp() -> datetime.datetime:
        seconds = choice(
            [
                0,
                0,
                8,
                8.0009,
                8.001,
                300,
                301,
                1800,
                86400,
                -86400 * 40,
                86400 * 120,
                86400 * 250,
            ]
        )
        return START + datetime.timedelta(seconds=seconds)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def make_json_object(field_choices: dict[str, list[str]]) -> str:
        names = [name for name in field_choices if rng.random() < 0.96] + rng.sample(
            list(field_choices), 1
        )
        values = [
            choice(field_choices[name] if rng.random() < 0.9 else JSON_EDGE_CASES)
            for name in names
        ]
        return (
            "{"
            + ", ".join(f'"{name}": {value}' for name, value in zip(names, values))
            + "}"
        )

    def make_record() -> dict:
        return {
            "vendor": choice(VENDORS),
            "invoice_number": choice(NUMBERS),
            "invoice_date": choice(DATES),
            "period": choice(PERIODS),
            "city": choice(["Oslo", "Oslo", "Oslo", "Bern", "ALL", "", None]),
            "country": choice(["Norway", "", None]),
            "country_code": choice(["NO", "NO", "CH", "", None]),
            "currency": choice(CURRENCIES),
            "usd_rate": choice([1.0, 0.92, 10.0, 0.00002, 25000000.0, 0.0, -1.0, None]),
            **{
                name: choice(AMOUNTS)
                for name in (
                    "total_amount",
                    "tax_amount",
                    "total_amount_usd",
                    "base_rate",
                )
            },
            "total_volume_kwh": choice(
                [1000.0, 1000.0, 2000000.0, 7.0, 0.0, -3.0, None]
            ),
            "current_pue": choice(PUES),
            "pue_cap": choice(PUES),
            "processed_at": f"{make_timestamp().isoformat()}+00:00",
            "source_file": choice(FILES),
            "pipeline_version": "3.0",
            "processing_duration_ms": choice([0, 5, 2**31 - 1, rng.randrange(9000)]),
            "bedrock_model_used": choice(["reader-1", "reader-2", "unknown"]),
            "data_quality_warnings": choice(
                [[], ["bad_date x", "bad_date"], ["negative:pue_cap", None, "", " odd"]]
            ),
        }

    def make_stored_record(index: int) -> dict:
        key = (
            ["N-A", "A_B", "007", "R-1", "R-2", "", "é"][index]
            if index < 7
            else f"K{index}"
        )
        return {"record_key": key} | {
            name: value for name, value in make_record().items() if rng.random() < 0.95
        }

    response_choices = {
        "vendor": list(map(json.dumps, VENDORS)),
        "invoice_number": [
            *map(json.dumps, NUMBERS),
            "12345678901234567890123",
            *map(str, range(size // 8)),
        ],
        "invoice_date": list(map(json.dumps, DATE_STRINGS)),
        "period": list(map(json.dumps, PERIOD_STRINGS)),
        "currency": list(map(json.dumps, CURRENCIES)),
        "city": ['"\\u3000Oslo "', '"Z\\u00fcrich"'],
        "\\u0063ountry": ['"Norway"'],
        "country_code": ['"no"', '"deu"', '"ß"'],
        "total_amount": [*JSON_AMOUNTS, *["100", "0.23"] * 20],
        **dict.fromkeys(
            ["tax_amount", "total_volume_kwh", "base_rate", "current_pue", "pue_cap"],
            JSON_AMOUNTS,
        ),
        **dict.fromkeys(
            ["usd_rate", "total_amount_usd", "Vendor", "meter.ids", "😀", "￠"],
            JSON_AMOUNTS,
        ),
    }
    file_choices = response_choices | {
        "processing_duration_ms": ["5", "5.0", "2147483648", '"5"'],
        "data_quality_warnings": [
            "[]",
            '["a", "b"]',
            '["a", null]',
            '["a", 1]',
            "[null]",
            '[["a"]]',
        ],
    }

    def make_response(response_id: int) -> dict:
        text = choice(RESPONSE_TEMPLATES).replace(
            "@", make_json_object(response_choices)
        )
        return {
            "response_id": response_id,
            "document_id": choice(
                [1, rng.randrange(size // 4), rng.randrange(size // 2)]
            ),
            "bucket_name": "bills",
            "object_key": choice(FILES),
            "started_at": make_timestamp(),
            "responded_at": make_timestamp(),
            "duration_ms": choice([0, 1200, 2**31 - 1]),
            "raw_response": choice([text] * 14 + [choice(MALFORMED_JSON), None]),
        }

    def make_document(document_id: int) -> dict:
        lines = [
            choice(VENDORS),
            choice(PAGE_LINES[:6]),
            *rng.sample(PAGE_LINES, rng.randrange(9)),
        ]
        lines += [f"Date: {choice(DATE_STRINGS)}", f"Period: {choice(PERIOD_STRINGS)}"]
        return {
            "document_id": document_id,
            "bucket_name": choice(["bills", "bills", "other"]),
            "object_key": choice(FILES),
            "uploaded_at": make_timestamp(),
            "size_bytes": document_id,
            "page_text": choice(
                [choice(["\n", "\r\n", "\r"]).join(lines)] * 12
                + ["", " \n", "one line", None]
            ),
        }

    def make_notification(event_id: int) -> dict:
        malformed_keys = [
            "raw/invoices/%E4%zz%.pdf",
            "raw%2Finvoices/%ed%a0%80%2541.pdf",
            "raw/invoices/é%C3",
            5,
            None,
        ]
        keys = [
            choice([quote_plus(choice(FILES), safe="/")] * 6 + [choice(malformed_keys)])
            for _ in range(rng.randrange(4))
        ]
        entries = [
            {
                "s3": {
                    "bucket": {"name": choice(["bills"] * 8 + [3])},
                    "object": {"key": key},
                }
            }
            for key in keys
        ]
        entries.insert(
            0, choice([None, "text", {}, {"s3": []}, {"s3": {"bucket": "b"}}, *entries])
        )
        payload = json.dumps(
            {
                "Records": choice(
                    [entries] * 12 + [entries[-1], json.dumps(entries), None]
                )
            }
        )
        return {
            "event_id": event_id,
            "sent_at": make_timestamp(),
            "payload": choice([payload] * 12 + [payload + "x", "[]", None]),
        }

    def make_request(request_id: int) -> dict:
        filenames = list(
            map(
                json.dumps,
                [
                    "a b.PDF",
                    "ab.PDF",
                    "e\u0301½.png",
                    "../x",
                    "請求書.jpeg",
                    "?!",
                    "upload.pdf",
                ],
            )
        )
        upload_body = make_json_object(
            {"filename": filenames, "content_type": ['"image/png"']}
        )
        paths = ["/upload"] * 6 + [
            "/invoices",
            "/invoices/",
            "/invoices/N-A",
            "/invoices/N/A",
            "/invoices/é",
            "/stats",
        ]
        return {
            "request_id": request_id,
            "requested_at": make_timestamp(),
            "http_method": choice(["GET", "POST", "POST", "post"]),
            "url_path": choice(paths),
            "body": choice(
                [upload_body] * 6 + [choice(MALFORMED_JSON), "{}", " ", None]
            ),
        }

    def make_stored_file(index: int) -> dict:
        body = make_json_object(
            file_choices | choice([{}, {}, {"invoice_id": ["null"]}])
        )
        prefix = choice(["processed/invoices/"] * 9 + ["processed/other/"])
        return {
            "object_key": f"{prefix}{index // 2}{'-' * (index % 2)}{choice(['.json'] * 9 + ['.JSON', ''])}",
            "modified_at": make_timestamp(),
            "body": choice(
                [body] * 9
                + [
                    f"{body}\n",
                    body.replace(", ", ",\n", 1),
                    body * 2,
                    choice(MALFORMED_JSON),
                    None,
                ]
            ),
        }

    def make_extraction(extraction_id: int) -> dict:
        def make_line_item() -> dict | None:
            amounts = {
                name: choice(AMOUNTS)
                for name in ("quantity", "unit_price", "line_total")
            }
            description = choice(["Rack  Rent", " rack\xa0rent", "Kühlung", "", None])
            return choice([amounts | {"description": description}] * 5 + [None])

        return {
            "extraction_id": extraction_id,
            "extracted_at": make_timestamp(),
            "invoice_id": choice([*NUMBERS, "", " ", None]),
            "vendor_name": choice([*VENDORS, None]),
            "invoice_date": choice(DATES),
            "due_date": choice(
                [
                    None,
                    None,
                    NEW_YEAR - datetime.timedelta(choice([0, 1, 30, 31, 60, 90, 91])),
                ]
            ),
            "currency": choice([*CURRENCIES, " usd "]),
            **{
                name: choice([*AMOUNTS, 100.5, 100.505, None])
                for name in ("subtotal", "tax_amount", "total_amount")
            },
            "payment_status": choice(
                [None, None, None, " paid\t", "UNPAID", "Overdue", "pending"]
            ),
            "line_items": choice(
                [[make_line_item() for _ in range(rng.randrange(4))]] * 5 + [None]
            ),
            "service_description": choice([" Cooling ", "\u3000", "", None]),
            "payment_note": choice(NOTES),
        }

    return {
        "invoices": [make_stored_record(index) for index in range(size)],
        "invoice_writes": add_duplicates(
            [
                make_record()
                | {"write_id": index, "total_amount": choice(AMOUNTS[:-1])}
                for index in range(size)
            ]
        ),
        "model_responses": add_duplicates(
            [make_response(index) for index in range(2 * size)]
        ),
        "raw_documents": [make_document(index) for index in range(size // 2)],
        "arrival_events": add_duplicates(
            [make_notification(index) for index in range(size)]
        ),
        "api_requests": [make_request(index) for index in range(size)],
        "stored_files": [make_stored_file(index) for index in range(size)],
        "itemized_invoices": [make_extraction(index) for index in range(size)],
        "config_versions": _build_config_versions(),
        "field_labels": _build_field_labels(),
        "country_names": [
            {
                "printed_name": "UK",
                "country": "United Kingdom",
                "country_code": "GB",
                "currency": "GBP",
            },
            {
                "printed_name": "Uk",
                "country": "Ukraine",
                "country_code": "UA",
                "currency": "UAH",
            },
            {
                "printed_name": "Schweiz",
                "country": "Switzerland",
                "country_code": "CH",
                "currency": "CHF",
            },
        ],
    }


def _build_config_versions() -> list[dict]:
    def make_config_json(rates_json: str, **settings) -> str:
        return json.dumps(settings | {"usd_exchange_rates": "@"}).replace(
            '"@"', rates_json
        )

    rates_json = '{"_comment": "x", "EUR": 9, "EUR": 0.8, "USD": "1.0", "NOK": 0, "JPY": -1, "GBP": "1e2", "eur": null}'
    deployments = [
        (0, make_config_json('{"EUR": 5}', bedrock_model_id="overtaken")),
        (
            0,
            make_config_json(
                rates_json,
                bedrock_model_id="reader-1",
                max_tokens=9,
                prompt_version="v3",
            ),
        ),
        (300, '{"bedrock_model_id": "cut'),
        (301, make_config_json('{"_comment": "none yet"}', bedrock_model_id=7)),
        (
            1800,
            make_config_json(
                "[1]", bedrock_model_id="", temperature="1", max_tokens=9.0
            ),
        ),
        (
            86400,
            make_config_json(
                '{"EUR": 2}',
                bedrock_model_id="reader-2",
                temperature=0,
                prompt_version="v9",
            ),
        ),
        (86400 * 36500, make_config_json('{"EUR": 0.4, "USD": "1", "NOK": 0}')),
    ]
    return [
        {
            "config_id": config_id,
            "deployed_at": START + datetime.timedelta(seconds=seconds),
            "content": content,
        }
        for config_id, (seconds, content) in enumerate(deployments)
    ]


def _build_field_labels() -> list[dict]:
    captions_by_field = {
        "vendor": ["From"],
        "invoice_number": ["Ref"],
        "invoice_date": ["Date"],
        "period": ["Period"],
        "total_amount": ["Total Due", "Total", "total"],
        "subtotal": ["Subtotal", "TOTAL"],
        "tax_amount": ["VAT"],
        "total_volume_kwh": ["Usage"],
        "base_rate": ["Rate"],
        "current_pue": ["PUE"],
        "pue_cap": ["PUE Cap"],
    }
    return [
        {"caption": caption, "field_name": field, "priority": priority}
        for field, captions in captions_by_field.items()
        for priority, caption in enumerate(captions, 1)
    ]
