"""Quarantine API responses that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.schemas import BIGINT, INT, STRING, Table, columns
from playmart.sources.warehouse import Warehouse

QUARANTINE_RESPONSES = Table(
    "quarantine_responses",
    columns(
        response_id=BIGINT,
        request_id=BIGINT,
        endpoint=STRING,
        page_no=INT,
        url=STRING,
        verdict=STRING,
    ),
)


def quarantine_responses(validated_responses: DataFrame, warehouse: Warehouse) -> None:
    """Idempotently append responses whose verdict is not 'ok', keeping their URLs so they can be refetched."""
    warehouse.append_new(
        QUARANTINE_RESPONSES,
        validated_responses.filter("verdict != 'ok'"),
        "response_id",
    )
