"""Readers: landed CSV in its header/schema modes, landed line tables,
file inventories, Parquet/JSON datasets and catalog tables."""
