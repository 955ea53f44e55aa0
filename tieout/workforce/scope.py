"""Migration scope parameters used to filter the extracts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from tieout.operators.scope import IdList


@dataclass(frozen=True)
class Scope:
    """Origin and destination filters for one migration wave. An ID list set to ``None`` applies no filter."""

    origin_companies: IdList | None = None
    origin_units: IdList | None = None
    excluded_users: IdList | None = None
    destination_companies: IdList | None = None
    destination_sites: IdList | None = None
    terminated_after: date = date(2025, 1, 1)
    created_by: date = date(2025, 12, 31)
    # Identifiers of the audited feature: its key in the origin and its ID in the destination.
    feature_key: str = "shift_swap"
    feature_id: str = "00000000-0000-4000-8000-000000000001"


FULL_MIGRATION_SCOPE = Scope()
