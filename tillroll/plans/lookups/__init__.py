"""Current and point-in-time lookups of total amounts and transaction counts."""
