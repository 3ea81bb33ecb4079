"""Generic DataFrame operators for fixed-width ingestion and incremental loading."""
