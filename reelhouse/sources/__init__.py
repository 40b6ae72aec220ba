"""Reading and writing tables: declared schemas, versioned publishing, landing fetches, JDBC extract."""
