"""Getting rows in and out: shop tables, text, CSV and columnar files, the catalog and outside systems."""
