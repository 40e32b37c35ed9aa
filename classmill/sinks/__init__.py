"""Writers for tables, files and documents."""
