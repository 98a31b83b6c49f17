"""The warehouse data model: table schemas, constraints and data quality rules for each entity."""
