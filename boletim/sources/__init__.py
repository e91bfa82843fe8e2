"""Reading and writing: raw tables, delimited files, lake tables by path,
keyed upserts and the JDBC warehouse."""
