"""Column rules: functions that take and return ``Column`` expressions, all JVM-side."""
