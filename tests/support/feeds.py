"""Test feed builders. All data is synthetic, including names, numbers and malformed text."""

import random
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from copaylake.sources.schemas import (
    ALTERNATIVES,
    AUDIT_EVENTS,
    FEED_SCHEMAS,
    RULES,
    get_declared_types,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "  padded ",
    "007",
    'say "when", please',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "old\rmac",
    "\n",
    "\ttab",
    "# no comment",
    "null",
    "80 µg 水 😀",
    "￿",
    'long, "text"\n' * 400,
]


def at(text: str) -> datetime:
    """Parse an ISO date or datetime string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns omitted from a mapping are null."""
    column_types = dict(field.split() for field in schema.split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= column_types.keys() for record in records)
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
        ),
    )


def table(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_feed(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Build a DataFrame with the named feed's schema, filling omitted columns with nulls."""
    return table(spark, FEED_SCHEMAS[name], rows)


def write_feeds(output_dir: Path, feeds: Mapping[str, Sequence[Mapping]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in feeds.items():
        pq.write_table(
            make_arrow_table(FEED_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in records),
        key=lambda row: [(v is not None, v) for v in row],
    )


def generate_messy_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve feeds with dirty, skewed and edge-case data.

    Values have low cardinality to force duplicate keys and sort ties. One hot key each for
    transaction, member, plan and drug accounts for about a third of the rows. Timestamps fall on
    day, window and session boundaries, and any column except a row's own ID may be null.
    """
    rng = random.Random(seed)
    dimension_sizes = {
        "dim_member": 40,
        "dim_plan": 8,
        "dim_drug": 24,
        "dim_pharmacy": 6,
        "dim_prescriber": 12,
    }
    generators = _value_generators(rng)

    def generate_value(column: str, data_type: str) -> object:
        is_flag = column.startswith("is_") or column.endswith(("_flag", "_required"))
        generator = (
            generators.get(column) or generators["flag" if is_flag else data_type]
        )
        return None if rng.random() < 0.06 else generator()

    def generate_feed(name: str) -> list[dict]:
        column_types = get_declared_types(name)
        key_column = next(iter(column_types))
        rows = [
            {
                column: generate_value(column, data_type)
                for column, data_type in column_types.items()
            }
            for _ in range(dimension_sizes.get(name, 300))
        ]
        for index, row in enumerate(rows):
            if name in dimension_sizes:
                row[key_column] = index
            elif name in (ALTERNATIVES, RULES, AUDIT_EVENTS):
                row[key_column] = f"id-{index}"
            elif key_column != "transaction_id":
                row[key_column] = f"id-{rng.randrange(200)}"
        duplicates = [] if name in dimension_sizes else rng.choices(rows, k=30)
        return rng.sample(rows + duplicates, len(rows) + len(duplicates))

    return {name: generate_feed(name) for name in FEED_SCHEMAS}


def _value_generators(rng: random.Random) -> dict[str, Callable[[], object]]:
    """Return random value generators keyed by column name, with fallbacks keyed by data type."""

    def make_skewed_sampler(*values: object) -> Callable[[], object]:
        return lambda: values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def random_timestamp() -> datetime:
        day_offset = make_skewed_sampler(
            0, -365, -62, -32, -31, -30, -1, 1, 29, 30, 31, 45, 59, 62
        )()
        seconds = rng.choice(
            [
                0,
                0,
                -0.000001,
                -150,
                0.0015,
                1,
                300,
                300.000001,
                600,
                1800,
                3600,
                5400.001,
            ]
        )
        return at("2026-01-01") + timedelta(days=day_offset, seconds=seconds)

    def random_timestamp_string() -> str:
        timestamp = random_timestamp()
        valid_strings = [
            timestamp.isoformat().replace("+00:00", "Z"),
            timestamp.astimezone(timezone(timedelta(hours=-5))).isoformat(),
            timestamp.replace(tzinfo=None).isoformat(" "),
        ]
        return rng.choice(
            valid_strings
            if rng.random() < 0.9
            else ["", "never", "2025-02-30T10:00:00Z", "12:00:00"]
        )

    def random_date() -> date:
        extreme_date = rng.choice([date(9999, 12, 31), date(1969, 12, 31)])
        return (
            extreme_date
            if rng.random() < 0.15
            else random_timestamp().date() + timedelta(days=rng.choice([0, 0, 1, 7]))
        )

    random_ndc = make_skewed_sampler(
        *(f"00000-{number:04}-00" for number in range(20)),
        "00000000100",
        "00000-0001-00\n",
        "",
    )
    random_plan_type = make_skewed_sampler(
        "Commercial", "DoD", "DoD", "DOD", "DoD ", "Senior", ""
    )
    return {
        "string": make_skewed_sampler("a", "b", "b", *EDGE_CASE_STRINGS),
        "int": make_skewed_sampler(30, 30, -1, 0, 1, 7, 90, 365, 999, 600_000),
        "bigint": make_skewed_sampler(*range(10), 2**40),
        "double": lambda: rng.choice(
            [0.0, 99.99, 100.0, -5.25, 25_000.1, *(rng.randrange(15_000) / 100,) * 9]
        ),
        "date": random_date,
        "timestamp": random_timestamp,
        "flag": make_skewed_sampler("Y", "N", "N", "y", ""),
        "is_test": make_skewed_sampler("N", "N", "N", "y", "Y"),
        "is_generic": make_skewed_sampler("N", "N", "N", "y", "Y"),
        "reversal_flag": make_skewed_sampler("N", "N", "N", "N", "y", "Y"),
        "success_flag": make_skewed_sampler("N", "N", "Y", "Y", "n"),
        "transaction_id": make_skewed_sampler(
            *(f"T{number}" for number in range(60)), "t1", "", " "
        ),
        "ts_request_utc": random_timestamp_string,
        "plan_id": make_skewed_sampler("P0", "P1", "P2", "P3", "p0", ""),
        "plan_type": random_plan_type,
        "patient_plan_type": random_plan_type,
        "pharmacy_type": make_skewed_sampler("retail", "mail_order", ""),
        "ndc": random_ndc,
        "drug_ndc": random_ndc,
        "alt_drug_ndc": random_ndc,
        "alt_drug_type": make_skewed_sampler(
            "generic", "Generic", "generic ", "therapeutic", ""
        ),
        "claim_status": make_skewed_sampler(
            "PAID", "PAID", "PAID", "paid", "REJECTED", "REVERSED"
        ),
        "rule_type": make_skewed_sampler("PA", "STEP_THERAPY", "QUANTITY_LIMIT", "pa"),
        "decision_status": make_skewed_sampler(
            "APPROVED", "DENIED", "DENIED", "PENDING", "denied"
        ),
        "event_type": make_skewed_sampler(
            "RECEIVED", "RESPONDED", "RESPONDED", "ERROR", "received"
        ),
        **dict.fromkeys(
            (
                "channel",
                "request_channel",
                "source_system",
                "specialty",
                "segment",
                "drug_class",
            ),
            make_skewed_sampler("a", "b", "B", ""),
        ),
        **dict.fromkeys(
            ("member_id", "ssn", "email"),
            lambda: rng.choice(["x{}", "X{}", " x{} ", "x{}", "", " "]).format(
                rng.randrange(70)
            ),
        ),
    }
