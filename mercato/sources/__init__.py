"""Raw-table schemas, readers, stream readers and table writers."""
