"""Reading and writing files: order JSON, catalog CSV, schema inference and exports."""
