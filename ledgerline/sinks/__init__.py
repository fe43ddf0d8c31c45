"""Writers: whole-table replacement, key-checked append, the bar snapshot,
news documents and keyed news messages."""
