"""Writers for the date-partitioned lake, the warehouse and merge target tables."""
