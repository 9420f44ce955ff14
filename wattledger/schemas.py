"""Schemas for the invoice record and all input tables."""

PIPELINE_VERSION = "3.0"

# The invoice record: column name, SQL type and catalog comment, in stored order.
RECORD_FIELDS = (
    ("vendor", "string", "Supplier that issued the bill"),
    ("invoice_number", "string", "Number that the supplier gave the bill"),
    ("invoice_date", "date", "Day of issue"),
    ("period", "string", "Billed month, usually yyyy-MM"),
    ("city", "string", "City of the billed site"),
    ("country", "string", "Country of the billed site, in English"),
    ("country_code", "string", "ISO 3166 code of that country"),
    ("currency", "string", "ISO 4217 code of the billing currency"),
    ("total_amount", "double", "Amount payable in the billing currency, tax included"),
    ("tax_amount", "double", "Tax within the total"),
    ("usd_rate", "double", "Units of the billing currency per US dollar"),
    ("total_amount_usd", "double", "The total in US dollars"),
    ("total_volume_kwh", "double", "Billed energy in kilowatt-hours"),
    ("base_rate", "double", "Price of one kilowatt-hour in the billing currency"),
    ("current_pue", "double", "Measured ratio of facility power to IT power"),
    ("pue_cap", "double", "Highest such ratio that the supplier agreed to"),
    ("processed_at", "string", "When the record was made, as ISO 8601 text in UTC"),
    ("source_file", "string", "Address of the uploaded document"),
    ("pipeline_version", "string", "Version of the record layout"),
    ("processing_duration_ms", "int", "Milliseconds spent on the document"),
    ("bedrock_model_used", "string", "Extraction model that read the document"),
    (
        "data_quality_warnings",
        "array<string>",
        "Codes of the doubts raised during validation",
    ),
)
RECORD_TYPES = {name: sql_type for name, sql_type, _ in RECORD_FIELDS}
RECORD_COLUMNS = tuple(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in RECORD_TYPES.items()
)

# Timestamp used to order records with the same key: the document's upload time or the record file's write time
# if the store has it, otherwise the record's own processed_at.
INVOICE_TIME = "coalesce(version_time, processed_at)"

# Fields extracted from an invoice, grouped by type. Numeric fields are listed in the order their warnings appear.
TEXT_FIELDS = (
    "vendor",
    "invoice_number",
    "currency",
    "city",
    "country",
    "country_code",
)
PUE_FIELDS = ("current_pue", "pue_cap")
NUMBER_FIELDS = (
    "total_amount",
    "tax_amount",
    "total_volume_kwh",
    "base_rate",
    *PUE_FIELDS,
)
EXTRACTED_FIELDS = (*TEXT_FIELDS, "invoice_date", "period", *NUMBER_FIELDS)

# An invoice missing any of these fields cannot be stored.
REQUIRED_FIELDS = ("vendor", "invoice_number", "invoice_date", "total_amount")

TABLE_SCHEMAS = {
    "invoices": f"record_key string, {RECORD_SCHEMA}",
    "invoice_writes": f"write_id bigint, {RECORD_SCHEMA}",
    "stored_files": "object_key string, modified_at timestamp_ntz, body string",
    "raw_documents": (
        "document_id bigint, bucket_name string, object_key string, uploaded_at timestamp_ntz, "
        "size_bytes bigint, page_text string"
    ),
    "arrival_events": "event_id bigint, sent_at timestamp_ntz, payload string",
    "model_responses": (
        "response_id bigint, document_id bigint, bucket_name string, object_key string, "
        "started_at timestamp_ntz, responded_at timestamp_ntz, duration_ms int, raw_response string"
    ),
    "api_requests": "request_id bigint, requested_at timestamp_ntz, http_method string, url_path string, body string",
    "itemized_invoices": (
        "extraction_id bigint, extracted_at timestamp_ntz, invoice_id string, vendor_name string, "
        "invoice_date date, due_date date, currency string, subtotal double, tax_amount double, "
        "total_amount double, payment_status string, purchase_order_number string, "
        "line_items array<struct<description: string, quantity: double, unit_price: double, line_total: double>>, "
        "service_description string, payment_note string"
    ),
    "config_versions": "config_id bigint, deployed_at timestamp_ntz, content string",
    "field_labels": "caption string, field_name string, priority int",
    "country_names": "printed_name string, country string, country_code string, currency string",
}
