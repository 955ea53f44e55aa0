"""Writers for audit outputs: reports, snapshots and quarantined records."""
