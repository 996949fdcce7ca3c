"""Column -> Column building blocks: schemas, JSON codec, event time, indicators, Luhn digits, draws."""
