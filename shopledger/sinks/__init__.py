"""Writers: replaceable Parquet tables, tab-separated text exports and JSON documents."""
