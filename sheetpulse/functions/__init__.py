"""Column expressions: parsing cell texts and rendering messages."""
