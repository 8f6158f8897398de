"""Jobs over the raw tables, one module per area, each with DuckDB SQL stating its results."""
