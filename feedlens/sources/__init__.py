"""Reading and writing: topic messages, record streams, archives, tables and databases."""
