"""Column expressions for the business rules; each returns a ``Column``."""
