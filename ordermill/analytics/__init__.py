"""Read-only reports on data quality, spend, customers and baskets."""
