"""Writers: versioned Parquet snapshots, catalog registration, row audits."""
