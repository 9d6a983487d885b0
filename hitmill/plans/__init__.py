"""Query plan utilities: lineage truncation and named query discovery."""
