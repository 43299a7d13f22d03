"""Writers for tables, reports and intermediate results on shared storage."""
