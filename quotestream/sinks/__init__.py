"""Writers: topic records, Parquet folders, versioned tables and JDBC tables."""
