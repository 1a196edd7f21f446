"""Reading and writing: landed tables with declared schemas, the broker message
stream and its decoder, and the warehouse (table creation, mart writes, partition
replacement)."""
