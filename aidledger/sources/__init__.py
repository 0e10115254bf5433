"""Reading and writing the ledger: Parquet tables, SQL text, XML and SQLite files."""
