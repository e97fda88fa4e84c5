"""Writers: stored tables, views, JSON lines and JDBC exports."""
