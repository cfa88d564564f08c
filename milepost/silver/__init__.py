"""Silver layer: the typed accident and weather tables that marts and models read."""
