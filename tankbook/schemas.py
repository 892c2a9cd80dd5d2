"""Column types, keys and schemas for all input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
INTEGER = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
BYTES = BinaryType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()

# Use decimals for litres and money so that sums don't depend on row order.
MEASURE = DecimalType(18, 6)
TOTAL = DecimalType(28, 6)
PRICE = DecimalType(18, 4)
PERCENT = DecimalType(18, 2)

# Composite key identifying one fuel product at one station.
STATION_PRODUCT_KEY = ["station_id", "product_id"]
DAILY_KEY = [*STATION_PRODUCT_KEY, "business_date"]
WEEKLY_KEY = [*STATION_PRODUCT_KEY, "week_start"]


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from ``base_schemas``, appending one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


_STATION_PRODUCT_FIELDS = columns(station_id=ID, product_id=ID)
_DAILY_KEY_FIELDS = columns(_STATION_PRODUCT_FIELDS, business_date=DATE)
_INVOICE_LINE_FIELDS = columns(uuid=TEXT, line_no=INTEGER, station_id=ID, product_id=ID)

# Audit columns on every row of a keyed table: the timestamp and revision of its last write,
# whether that write was an insert or an update, and whether an update changed any value.
AUDIT = columns(computed_at=TIMESTAMP, revision=INTEGER, action=TEXT, changed=FLAG)

STATIONS = columns(station_id=ID, station=TEXT, capacity=MEASURE, active=FLAG)
PRODUCTS = columns(product_id=ID, product=TEXT, active=FLAG)
INBOX_FOLDERS = columns(entry_id=ID, folder=TEXT, kind=TEXT, station_id=ID)
INVOICE_FILES = columns(file_path=TEXT, modified_at=TIMESTAMP_NTZ, content=BYTES)
SNAPSHOTS = columns(_DAILY_KEY_FIELDS, closing=MEASURE)
FOLLOWUPS = columns(
    _DAILY_KEY_FIELDS, attended_at=TIMESTAMP_NTZ, attended_by=TEXT, note=TEXT
)

REGISTRY = columns(
    uuid=TEXT,
    kind=TEXT,
    station_id=ID,
    file_name=TEXT,
    status=TEXT,
    line_count=COUNT,
    loaded_at=TIMESTAMP_NTZ,
)
SALES = columns(
    _INVOICE_LINE_FIELDS,
    issued_at=TIMESTAMP_NTZ,
    business_date=DATE,
    time_of_day=TEXT,
    shift=TEXT,
    litres=MEASURE,
    unit_price=MEASURE,
    subtotal=MEASURE,
    total=MEASURE,
    customer_tax_id=TEXT,
    customer_name=TEXT,
    loaded_at=TIMESTAMP_NTZ,
)
PURCHASES = columns(
    _INVOICE_LINE_FIELDS,
    received_at=TIMESTAMP_NTZ,
    business_date=DATE,
    litres=MEASURE,
    unit_cost=MEASURE,
    subtotal=MEASURE,
    total=MEASURE,
    supplier_tax_id=TEXT,
    supplier_name=TEXT,
    loaded_at=TIMESTAMP_NTZ,
)
QUARANTINE = columns(
    file_path=TEXT,
    kind=TEXT,
    station_id=ID,
    uuid=TEXT,
    reason=TEXT,
    byte_count=COUNT,
    digest=TEXT,
    content=BYTES,
    loaded_at=TIMESTAMP_NTZ,
)
_VALIDATED_LINE_FIELDS = columns(
    line_no=INTEGER,
    description=TEXT,
    quantity=MEASURE,
    unit_price=MEASURE,
    amount=MEASURE,
    product_id=ID,
    rejection=TEXT,
)
LOAD_JOURNAL = columns(
    QUARANTINE,
    folder=TEXT,
    file_name=TEXT,
    modified_at=TIMESTAMP_NTZ,
    read_error=TEXT,
    outcome=TEXT,
    seen_in=TEXT,
    issued_at=TIMESTAMP_NTZ,
    issuer_tax_id=TEXT,
    issuer_name=TEXT,
    receiver_tax_id=TEXT,
    receiver_name=TEXT,
    lines=ArrayType(_VALIDATED_LINE_FIELDS),
    fact_count=COUNT,
)
PROCESSED_FILES = columns(file_path=TEXT, modified_at=TIMESTAMP_NTZ, outcome=TEXT)
INGEST_FILE_RESULTS = columns(
    file_path=TEXT,
    folder=TEXT,
    outcome=TEXT,
    fact_count=COUNT,
    final_path=TEXT,
    move_error=TEXT,
)
INGEST_COUNTS = columns(
    folder=TEXT,
    station_id=ID,
    kind=TEXT,
    file_count=COUNT,
    processed=COUNT,
    duplicates=COUNT,
    errors=COUNT,
    fact_count=COUNT,
    error_pct=DOUBLE,
    archived=COUNT,
    move_failures=COUNT,
)

DAILY_SALES = columns(
    _DAILY_KEY_FIELDS,
    litres=TOTAL,
    amount=TOTAL,
    avg_price=PRICE,
    line_count=COUNT,
    litres_morning=TOTAL,
    litres_afternoon=TOTAL,
    litres_night=TOTAL,
    price_sum=TOTAL,
)
WEEKLY_PURCHASES = columns(
    _STATION_PRODUCT_FIELDS,
    week_start=DATE,
    week_end=DATE,
    litres=TOTAL,
    cost=TOTAL,
    avg_cost=PRICE,
    line_count=COUNT,
    price_sum=TOTAL,
)
DAILY_LITRES = columns(_DAILY_KEY_FIELDS, litres=TOTAL)
DAILY_MOVEMENTS = columns(_DAILY_KEY_FIELDS, bought=TOTAL, sold=TOTAL)
BALANCES = columns(_DAILY_KEY_FIELDS, closing=TOTAL)
LEDGER = columns(
    _DAILY_KEY_FIELDS,
    opening=TOTAL,
    bought=TOTAL,
    sold=TOTAL,
    closing=TOTAL,
    fill_pct=PERCENT,
    status=TEXT,
)
PENDING_DAYS = columns(_STATION_PRODUCT_FIELDS, first_day=DATE, last_day=DATE, basis=ID)
ALERTS = columns(
    _DAILY_KEY_FIELDS,
    closing=TOTAL,
    fill_pct=PERCENT,
    severity=TEXT,
    response_hours=INTEGER,
)
NOTIFICATIONS = columns(
    _DAILY_KEY_FIELDS,
    severity=TEXT,
    channel=TEXT,
    run_no=INTEGER,
    closing=TOTAL,
    response_hours=INTEGER,
)
LIVE_STOCK = columns(
    _STATION_PRODUCT_FIELDS,
    stock=TOTAL,
    last_movement=DATE,
    fill_pct=PERCENT,
    status=TEXT,
)
ANOMALIES = columns(
    _DAILY_KEY_FIELDS,
    litres=DOUBLE,
    mean=DOUBLE,
    stddev=DOUBLE,
    z_score=DOUBLE,
    direction=TEXT,
    severity=TEXT,
)
BASELINES = columns(
    _STATION_PRODUCT_FIELDS,
    day_count=COUNT,
    litres_sum=TOTAL,
    stddev=DOUBLE,
    varies=FLAG,
    quartiles=ArrayType(DOUBLE),
)
LIVE_ANOMALIES = columns(DAILY_LITRES, z_score=DOUBLE, direction=TEXT, severity=TEXT)
FORECASTS = columns(
    _DAILY_KEY_FIELDS, kind=TEXT, predicted=DOUBLE, lower=DOUBLE, upper=DOUBLE
)
BACKTESTS = columns(
    _DAILY_KEY_FIELDS,
    cutoff_date=DATE,
    actual=TOTAL,
    naive=TOTAL,
    predicted=DOUBLE,
    lower=DOUBLE,
    upper=DOUBLE,
)
FORECAST_ACCURACY = columns(
    _STATION_PRODUCT_FIELDS,
    cutoff_date=DATE,
    day_count=COUNT,
    mean_error=DOUBLE,
    naive_mean_error=DOUBLE,
    coverage_pct=DOUBLE,
)
SUPPLIERS = columns(
    supplier_tax_id=TEXT,
    supplier_name=TEXT,
    first_date=DATE,
    last_date=DATE,
    invoice_count=COUNT,
    station_count=COUNT,
    litres=TOTAL,
    cost=TOTAL,
)
CUSTOMERS = columns(
    customer_tax_id=TEXT,
    customer_name=TEXT,
    first_date=DATE,
    last_date=DATE,
    invoice_count=COUNT,
    litres=TOTAL,
    amount=TOTAL,
    is_frequent=FLAG,
)

RUN_LOG = columns(
    process=TEXT,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    duration_seconds=DOUBLE,
    status=TEXT,
    row_count=COUNT,
    error_count=COUNT,
    message=TEXT,
)
HEARTBEATS = columns(process=TEXT, last_run_at=TIMESTAMP, status=TEXT)
