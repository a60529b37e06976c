"""Writers: CSV and Parquet folders, partitioned layouts, managed tables."""
