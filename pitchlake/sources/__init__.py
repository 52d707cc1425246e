"""Reading and writing tables: season documents, JSON Lines and layer tables."""
