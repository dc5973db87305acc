"""The jobs of the library, one module per area."""
