"""Credit default risk jobs over seven related tables, from raw ingestion to credit decisions."""
