"""Core warehouse logic: trip business rules, the star schema, the layers and their load pipelines."""
