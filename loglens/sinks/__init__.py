"""Writers for text folders, JDBC tables and catalog tables."""
