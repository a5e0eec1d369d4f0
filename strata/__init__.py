"""Retail lakehouse jobs on Spark: bronze, silver and gold layers for sales and purchase orders."""
