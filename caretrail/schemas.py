"""Declared schemas, keys and column roles of the seven raw extracts."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Table names in load order (dimensions first, then facts).
RAW_TABLES = (
    "care_clients",
    "workers",
    "funders",
    "funding_allocations",
    "service_visits",
    "claims",
    "reconciliation_exceptions",
)

RAW_DDL = {
    "funders": (
        "funder_id string, funder_name string, funding_type string, "
        "claim_limit decimal(12,2), documentation_sla_days int, extracted_at timestamp"
    ),
    "care_clients": (
        "client_id string, client_name string, city string, service_program string, "
        "intake_date string, active_flag boolean, extracted_at timestamp"
    ),
    "workers": (
        "worker_id string, worker_name string, worker_type string, home_city string, "
        "weekly_capacity_hours decimal(5,1), hire_date string, active_flag boolean, "
        "extracted_at timestamp"
    ),
    "funding_allocations": (
        "allocation_id string, client_id string, funder_id string, "
        "allocation_start_date string, allocation_end_date string, "
        "allocated_amount decimal(12,2), approved_hours decimal(10,1), extracted_at timestamp"
    ),
    "service_visits": (
        "visit_id string, client_id string, worker_id string, service_date string, "
        "service_type string, scheduled_hours decimal(5,1), completed_hours decimal(5,1), "
        "hourly_rate decimal(6,2), visit_status string, documentation_submitted_date string, "
        "documentation_delay_days int, extracted_at timestamp"
    ),
    "claims": (
        "claim_id string, visit_id string, client_id string, funder_id string, "
        "claim_date string, claim_amount decimal(10,2), claim_status string, "
        "rejection_reason string, submitted_late_flag boolean, "
        "duplicate_candidate_flag boolean, extracted_at timestamp"
    ),
    "reconciliation_exceptions": (
        "exception_id string, claim_id string, exception_type string, detected_date string, "
        "resolved_date string, exception_status string, exception_amount decimal(10,2), "
        "priority string, extracted_at timestamp"
    ),
}

# Primary key of each raw table.
PRIMARY_KEY = {
    "care_clients": "client_id",
    "workers": "worker_id",
    "funders": "funder_id",
    "funding_allocations": "allocation_id",
    "service_visits": "visit_id",
    "claims": "claim_id",
    "reconciliation_exceptions": "exception_id",
}

# Columns a raw extract must carry: all but the load timestamp, the optional
# documentation columns of visits, a claim's reason and flags, and the
# resolution date of an exception.
OPTIONAL_COLUMNS = {
    "service_visits": {"documentation_submitted_date", "documentation_delay_days"},
    "claims": {"rejection_reason", "submitted_late_flag", "duplicate_candidate_flag"},
    "reconciliation_exceptions": {"resolved_date"},
}


def raw_schema(table: str) -> StructType:
    """The declared StructType of a raw extract."""
    return StructType.fromDDL(RAW_DDL[table])


def raw_columns(table: str) -> list[str]:
    return [f.name for f in raw_schema(table).fields]


def required_columns(table: str) -> list[str]:
    optional = OPTIONAL_COLUMNS.get(table, set())
    return [c for c in raw_columns(table) if c != "extracted_at" and c not in optional]
