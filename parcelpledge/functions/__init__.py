"""Column expressions for the business rules and strict parsers shared by operators."""
