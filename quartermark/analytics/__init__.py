"""Read-only queries on earnings, prices, ownership, sectors and data quality."""
