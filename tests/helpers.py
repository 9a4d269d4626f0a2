"""Builders for small frames with the raw extract schemas.

All ids, names and amounts here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from caretrail.schemas import raw_schema

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def raw_frame(spark, table, rows):
    """A raw-schema frame from dicts; absent columns are NULL, extracted_at defaults to T0."""
    schema = raw_schema(table)
    out = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name, T0 if f.name == "extracted_at" else None)
            if v is not None and f.dataType.typeName() == "decimal" and not isinstance(v, Decimal):
                v = Decimal(str(v))
            values.append(v)
        out.append(tuple(values))
    return spark.createDataFrame(out, schema)


def visit(i, **kw):
    base = {"visit_id": f"VS{i:07d}", "client_id": "CL00001", "worker_id": "WK0001",
            "service_date": "2024-01-01", "service_type": "Personal Care", "scheduled_hours": 2.0,
            "completed_hours": 2.0, "hourly_rate": 50.00, "visit_status": "Completed",
            "documentation_delay_days": 1}
    base.update(kw)
    return base


def claim(i, **kw):
    base = {"claim_id": f"CM{i:07d}", "visit_id": f"VS{i:07d}", "client_id": "CL00001",
            "funder_id": "FN001", "claim_date": "2024-01-02", "claim_amount": 100.00,
            "claim_status": "Approved", "submitted_late_flag": False,
            "duplicate_candidate_flag": False}
    base.update(kw)
    return base


def client(i, **kw):
    base = {"client_id": f"CL{i:05d}", "client_name": f"Client {i}", "city": "Toronto",
            "service_program": "Home Care", "intake_date": "2024-01-01", "active_flag": True}
    base.update(kw)
    return base


def exception(i, **kw):
    base = {"exception_id": f"EX{i:05d}", "claim_id": f"CM{i:07d}", "exception_type": "Amount Discrepancy",
            "detected_date": "2024-01-10", "exception_status": "Open", "exception_amount": 100.00,
            "priority": "Medium"}
    base.update(kw)
    return base


def allocation(i, **kw):
    base = {"allocation_id": f"AL{i:05d}", "client_id": "CL00001", "funder_id": "FN001",
            "allocation_start_date": "2024-01-01", "allocation_end_date": "2025-12-31",
            "allocated_amount": 1000.00, "approved_hours": 100.0}
    base.update(kw)
    return base
