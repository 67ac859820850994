"""Writers for files, date-partitioned stores and databases."""
